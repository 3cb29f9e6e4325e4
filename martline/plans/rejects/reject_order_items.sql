SELECT change_id, item_pos, 'ORDER_ITEMS' AS source_table,
    CASE WHEN qty <= 0 THEN 'Invalid quantity' ELSE 'Negative unit_price' END AS error_message,
    -- Items are flat objects. Their members are stored in key order, and whole numbers without a fraction.
    '{' || array_to_string([
        to_json(key) || ':' || regexp_replace((element -> key)::VARCHAR, '\.0$', '')
        FOR key IN list_sort(json_keys(element))
    ], ',') || '}' AS raw_row
FROM $change_items
WHERE metadata_action != 'DELETE' AND (qty <= 0 OR unit_price < 0)
