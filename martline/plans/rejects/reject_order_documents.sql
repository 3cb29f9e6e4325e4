SELECT change_id, 'ORDERS_CUSTOMERS' AS source_table, document_fault AS error_message, raw_data AS raw_row
FROM $changes
WHERE metadata_action != 'DELETE' AND document_fault IS NOT NULL
