WITH rejected AS (
    SELECT order_id, count(*) AS rejects, min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
    FROM $rejects
    WHERE source_table = 'ORDERS_CUSTOMERS' AND order_id IS NOT NULL
    GROUP BY order_id
)
SELECT r.*, o.load_time AS fixed_at, o.row_id AS fixed_row_id
FROM rejected r
LEFT JOIN (SELECT * FROM $raw_orders WHERE valid_order AND valid_customer) o
    ON o.order_id = r.order_id AND o.load_time > r.last_rejected_at
QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY o.load_time, o.row_id) = 1
