json_extract(doc, '$.items[' || item_pos || ']') AS element,
TRY_CAST(element ->> '$.item_id' AS BIGINT) AS item_id,
element ->> '$.product' AS product,
TRY_CAST(element ->> '$.qty' AS BIGINT) AS qty,
TRY_CAST(element ->> '$.unit_price' AS DECIMAL(10, 2)) AS unit_price,
qty > 0 AND unit_price >= 0 AS valid_item
