WITH sides(side) AS (VALUES ('old'), ('new')),
source AS (
    SELECT * FROM $changes, sides WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND (side = 'old' OR known_status)
),
deciding AS (
    SELECT * FROM source WHERE kind IN ('DELETE/false', 'INSERT/true')
    QUALIFY row_number() OVER (PARTITION BY side, order_id ORDER BY change_id DESC) = 1
),
merged AS (
    SELECT m.* FROM (SELECT * FROM sides, mart_orders) m ANTI JOIN deciding USING (side, order_id)
    UNION ALL
    SELECT side, order_id, d.order_date, d.status, d.customer_id
    FROM mart_orders JOIN deciding d USING (order_id)
    WHERE kind = 'INSERT/true'
    UNION ALL
    SELECT side, order_id, order_date, status, customer_id
    FROM source ANTI JOIN mart_orders USING (order_id)
    WHERE metadata_action = 'INSERT'
)
SELECT * EXCLUDE (side), count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows
FROM merged
GROUP BY ALL
HAVING old_rows != new_rows
