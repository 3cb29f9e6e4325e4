WITH keyed (target, order_id, customer_id, item_id, content) AS (
    SELECT 'orders', order_id, NULL, NULL, to_json(m) FROM mart_orders m
    UNION ALL
    SELECT 'customers', NULL, customer_id, NULL, to_json(m) FROM mart_customers m
    UNION ALL
    SELECT 'order_items', order_id, NULL, item_id, to_json(m)
    FROM mart_order_items m
    WHERE order_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT target, order_id, customer_id, item_id, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING count(*) >= 2
