SELECT rank() OVER (ORDER BY rejected_at DESC) AS position, source_table, error_message, rejected_at, order_id, raw_row
FROM $rejects
