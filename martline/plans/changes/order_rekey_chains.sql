WITH RECURSIVE rekeys AS (
    SELECT change_id, lag(order_id) OVER in_order AS old_id, order_id AS new_id
    FROM $changes
    WINDOW in_order AS (PARTITION BY row_id ORDER BY change_id)
    QUALIFY kind = 'INSERT/true' AND lag(kind) OVER in_order = 'DELETE/true' AND old_id != new_id
),
links AS (SELECT old_id, arg_max(new_id, change_id) AS new_id FROM rekeys GROUP BY old_id),
reached (order_id, id) AS (
    SELECT old_id, new_id FROM links
    UNION
    SELECT order_id, new_id FROM reached JOIN links ON old_id = id
)
SELECT order_id, max(id) FILTER (old_id IS NULL) AS final_order_id,
    CASE WHEN final_order_id IS NOT NULL THEN count(*) END AS hops,
    final_order_id IS NULL AS in_loop,
    order_id IN (SELECT order_id FROM mart_orders) AS in_mart
FROM reached LEFT JOIN links ON old_id = id
GROUP BY order_id
