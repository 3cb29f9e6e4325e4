WITH source AS (SELECT * FROM $changes WHERE valid_order),
deciding AS (
    SELECT * FROM source WHERE kind IN ('DELETE/false', 'INSERT/true')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
)
SELECT m.* FROM mart_orders m ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, d.order_date, d.status, d.customer_id
FROM mart_orders JOIN deciding d USING (order_id)
WHERE kind = 'INSERT/true'
UNION ALL
SELECT order_id, order_date, status, customer_id
FROM source ANTI JOIN mart_orders USING (order_id)
WHERE metadata_action = 'INSERT'
