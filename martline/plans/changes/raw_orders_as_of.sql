SELECT row_id, raw_data, change_id AS last_change_id
FROM (
    SELECT row_id, raw_data, NULL::BIGINT AS change_id, 'INSERT' AS metadata_action FROM orders_raw
    UNION ALL
    SELECT row_id, raw_data, change_id, metadata_action
    FROM order_changes
    WHERE changed_at <= TIMESTAMP '2026-07-13' AND metadata_action IN ('INSERT', 'DELETE')
)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC NULLS LAST) = 1 AND metadata_action = 'INSERT'
