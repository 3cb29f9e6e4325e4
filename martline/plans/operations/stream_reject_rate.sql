SELECT time_bucket(INTERVAL 15 MINUTE, load_time) - to_minutes(minutes_back) AS window_start,
    count(*) AS documents, count(document_fault) AS rejected, rejected / documents AS reject_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM $raw_orders)
GROUP BY window_start
