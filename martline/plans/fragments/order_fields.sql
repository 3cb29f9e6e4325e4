CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS doc,
TRY_CAST(doc ->> '$.order_id' AS BIGINT) AS order_id,
TRY_CAST(regexp_extract(doc ->> '$.order_date', '^\d{4}-.*') AS TIMESTAMP) AS order_date,
doc ->> '$.status' AS status,
TRY_CAST(doc ->> '$.customer.customer_id' AS BIGINT) AS customer_id,
doc ->> '$.customer.name' AS name,
doc ->> '$.customer.email' AS email,
doc ->> '$.customer.country' AS country,
CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN json_array_length(doc, '$.items')::BIGINT END AS item_count,
status IN ('COMPLETED', 'PENDING', 'CANCELLED') AS known_status,
order_id IS NOT NULL AND customer_id IS NOT NULL AND known_status AS valid_order,
customer_id IS NOT NULL AND email IS NOT NULL AS valid_customer,
CASE
    WHEN order_id IS NULL THEN 'Missing order_id'
    WHEN customer_id IS NULL THEN 'Missing customer_id'
    WHEN email IS NULL THEN 'Missing email'
    WHEN NOT known_status THEN 'Invalid status value'
END AS document_fault
