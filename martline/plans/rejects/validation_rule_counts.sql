WITH outcomes (load_time, rule, passed) AS (
    SELECT load_time, unnest(['order_id', 'customer_id', 'email', 'status']),
        unnest([order_id IS NOT NULL, customer_id IS NOT NULL, email IS NOT NULL, known_status])
    FROM $raw_orders
    UNION ALL
    SELECT load_time, unnest(['qty', 'unit_price']), unnest([qty > 0, unit_price >= 0]) FROM $raw_items
),
expected AS (
    SELECT load_date, unnest(['order_id', 'customer_id', 'email', 'status', 'qty', 'unit_price']) AS rule
    FROM (SELECT DISTINCT load_time::DATE AS load_date FROM orders_raw)
)
SELECT load_date, e.rule,
    count(load_time) FILTER (o.passed) AS passed,
    count(load_time) FILTER (NOT o.passed) AS failed,
    count(load_time) FILTER (o.passed IS NULL) AS undecided
FROM expected e LEFT JOIN outcomes o ON o.load_time::DATE = e.load_date AND o.rule = e.rule
GROUP BY load_date, e.rule
