WITH removals AS (SELECT * FROM $changes WHERE kind = 'DELETE/false'),
hit AS (
    SELECT customer_id, count(*) AS delete_changes
    FROM removals
    WHERE valid_customer AND customer_id IN (SELECT customer_id FROM mart_customers)
    GROUP BY customer_id
)
SELECT customer_id, delete_changes, count(DISTINCT order_id) AS remaining_orders
FROM hit JOIN mart_orders USING (customer_id)
WHERE order_id NOT IN (SELECT order_id FROM removals WHERE valid_order)
GROUP BY ALL
