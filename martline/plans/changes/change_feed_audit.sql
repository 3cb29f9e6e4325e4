WITH compared AS (
    SELECT c.*,
        CASE lag(metadata_action) OVER in_order
            WHEN 'INSERT' THEN lag(c.raw_data) OVER in_order
            WHEN 'DELETE' THEN NULL
            ELSE r.raw_data
        END AS document_before,
        lag(metadata_action = 'DELETE' AND metadata_isupdate, 1, false) OVER in_order AS after_old_half,
        lead(metadata_action = 'INSERT' AND metadata_isupdate, 1, false) OVER in_order AS before_new_half
    FROM order_changes c LEFT JOIN orders_raw r USING (row_id)
    WHERE metadata_action IN ('INSERT', 'DELETE')
    WINDOW in_order AS (PARTITION BY row_id ORDER BY change_id)
)
SELECT changed_at::DATE AS change_date,
    CASE
        WHEN metadata_action = 'INSERT' AND document_before IS NOT NULL THEN 'row_already_there'
        WHEN metadata_action = 'DELETE' AND document_before IS NULL THEN 'row_not_there'
        WHEN metadata_action = 'DELETE' AND document_before != raw_data THEN 'other_old_document'
        WHEN metadata_action = 'INSERT' AND metadata_isupdate != after_old_half THEN 'unpaired_half'
        WHEN metadata_action = 'DELETE' AND metadata_isupdate AND NOT before_new_half THEN 'lost_new_half'
        ELSE 'consistent'
    END AS finding,
    count(*) AS changes, min(change_id) AS first_change_id
FROM compared
GROUP BY ALL
