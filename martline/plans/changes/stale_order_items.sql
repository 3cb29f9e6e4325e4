WITH updates AS (
    SELECT order_id, change_id
    FROM $changes
    WHERE kind IN ('INSERT/true', 'DELETE/false')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1 AND kind = 'INSERT/true'
),
listed AS (SELECT change_id, item_id, bool_or(valid_item IS TRUE) AS is_valid FROM $change_items GROUP BY ALL)
SELECT m.*, CASE WHEN is_valid IS NULL THEN 'removed' ELSE 'invalid' END AS reason, u.change_id
FROM mart_order_items m
JOIN updates u USING (order_id)
LEFT JOIN listed l ON l.change_id = u.change_id AND l.item_id = m.item_id
WHERE m.item_id IS NOT NULL AND is_valid IS NOT TRUE
