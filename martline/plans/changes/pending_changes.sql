SELECT change_id, row_id, changed_at, metadata_action, metadata_isupdate, order_id
FROM $changes
WHERE changed_at >= TIMESTAMP '2026-07-15'
