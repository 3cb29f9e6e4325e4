-- What is left of the changes after those that take effect and those that get a dead letter.
WITH acting AS (
    SELECT *, coalesce(order_id IN (SELECT order_id FROM mart_orders), false) AS in_mart
    FROM $changes
    WHERE kind IN ('INSERT/false', 'INSERT/true', 'DELETE/false')
),
accounted_for AS (
    SELECT max(change_id) AS change_id FROM acting WHERE valid_order AND in_mart AND kind != 'INSERT/false' GROUP BY order_id
    UNION ALL
    SELECT change_id FROM acting WHERE kind LIKE 'INSERT/%' AND (valid_order AND NOT in_mart OR document_fault IS NOT NULL)
)
SELECT change_id, order_id,
    CASE
        WHEN valid_order AND in_mart THEN if(kind = 'INSERT/false', 'resent', 'superseded')
        WHEN kind != 'DELETE/false' THEN 'no_status'
        WHEN in_mart THEN 'invalid_removal'
        ELSE if(order_id IS NULL, 'no_order_id', 'not_in_mart')
    END AS reason
FROM acting ANTI JOIN accounted_for USING (change_id)
