WITH source AS $merge_sources,
effects (target, inserted, updated, deleted, rows_before) AS (
    SELECT target, 1, 0, 0, 0 FROM source WHERE mart_rows = 0 AND kind LIKE 'INSERT/%'
    UNION ALL
    SELECT target, 0, if(kind = 'INSERT/true', mart_rows, 0), if(kind = 'DELETE/false', mart_rows, 0), 0
    FROM source
    WHERE kind IN ('DELETE/false', 'INSERT/true')
    QUALIFY row_number() OVER (PARTITION BY target, order_id, customer_id, item_id ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT 'rejected_records', 1, 0, 0, 0 FROM $changes WHERE metadata_action != 'DELETE' AND document_fault IS NOT NULL
    UNION ALL
    SELECT 'rejected_records', 1, 0, 0, 0 FROM $change_items WHERE metadata_action != 'DELETE' AND NOT valid_item
    UNION ALL SELECT 'orders', 0, 0, 0, count(*) FROM mart_orders
    UNION ALL SELECT 'customers', 0, 0, 0, count(*) FROM mart_customers
    UNION ALL SELECT 'order_items', 0, 0, 0, count(*) FROM mart_order_items
    UNION ALL SELECT 'rejected_records', 0, 0, 0, count(*) FROM rejected_records
)
SELECT target, sum(e.inserted)::BIGINT AS inserted, sum(e.updated)::BIGINT AS updated,
    sum(e.deleted)::BIGINT AS deleted, sum(rows_before + e.inserted - e.deleted)::BIGINT AS rows_after
FROM effects e
GROUP BY target
