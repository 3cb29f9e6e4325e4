SELECT order_id, count(*) AS deliveries, count(DISTINCT content) AS distinct_contents, min(load_time) AS first_load,
    max(load_time) AS last_load, last(row_id ORDER BY load_time, row_id) AS latest_row_id
FROM $order_contents
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) >= 2
