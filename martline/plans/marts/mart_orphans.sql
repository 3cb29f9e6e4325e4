SELECT 'order_without_customer' AS problem, customer_id AS id, count(*) AS affected_rows
FROM mart_orders ANTI JOIN mart_customers USING (customer_id)
GROUP BY ALL
UNION ALL
SELECT 'item_without_order', order_id, count(*)
FROM mart_order_items ANTI JOIN mart_orders USING (order_id)
GROUP BY ALL
UNION ALL
SELECT 'order_without_items', order_id, count(*)
FROM mart_orders ANTI JOIN mart_order_items USING (order_id)
GROUP BY ALL
