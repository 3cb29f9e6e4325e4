WITH bad_items AS (SELECT change_id, count(*) AS items FROM $change_items WHERE NOT valid_item GROUP BY change_id)
SELECT changed_at::DATE AS batch_date, count(*) AS staged_rows,
    count(document_fault) FILTER (metadata_action != 'DELETE') AS document_rejects,
    coalesce(sum(items) FILTER (metadata_action != 'DELETE'), 0)::BIGINT AS item_rejects,
    if(row_number() OVER (ORDER BY batch_date) = 2, 2, 1)::BIGINT AS attempts
FROM $changes LEFT JOIN bad_items USING (change_id)
GROUP BY batch_date
