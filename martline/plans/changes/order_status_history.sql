WITH steps AS (
    SELECT *, CASE WHEN metadata_action = 'INSERT' THEN struct_pack(order_id, status) END AS state
    FROM $changes
    WHERE metadata_action = 'INSERT' OR kind = 'DELETE/false'
),
turns AS (
    SELECT * FROM steps QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY row_id ORDER BY change_id)
)
SELECT change_id, row_id, order_id, status, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current,
    CASE lead(metadata_action) OVER in_order WHEN 'INSERT' THEN 'update' WHEN 'DELETE' THEN 'delete' END AS ended_by
FROM turns
WINDOW in_order AS (PARTITION BY row_id ORDER BY change_id)
QUALIFY metadata_action = 'INSERT'
