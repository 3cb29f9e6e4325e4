WITH ends AS (
    SELECT *,
        metadata_action = 'DELETE' AND change_id = min(change_id) OVER (PARTITION BY row_id)
        OR metadata_action = 'INSERT' AND change_id = max(change_id) OVER (PARTITION BY row_id) AS supplies_document
    FROM order_changes
    WHERE metadata_action IN ('INSERT', 'DELETE')
)
SELECT row_id, metadata_action, count(*) OVER same_row = 2 AS metadata_isupdate, change_id, raw_data
FROM ends
WHERE supplies_document
WINDOW same_row AS (PARTITION BY row_id)
QUALIFY count(*) OVER same_row = count(DISTINCT raw_data) OVER same_row
