SELECT target, order_id, customer_id, item_id,
    CASE WHEN mart_rows > 0 THEN 'ambiguous_change' ELSE 'double_insert' END AS conflict,
    count(*) AS source_rows, max(change_id) AS last_change_id
FROM $merge_sources
WHERE (target != 'order_items' OR order_id IS NOT NULL AND item_id IS NOT NULL)
    AND CASE WHEN mart_rows > 0 THEN kind IN ('DELETE/false', 'INSERT/true') ELSE kind LIKE 'INSERT/%' END
GROUP BY ALL
HAVING count(*) >= 2
