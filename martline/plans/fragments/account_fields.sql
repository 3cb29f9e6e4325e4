CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS doc,
TRY_CAST(doc ->> '$.account_id' AS BIGINT) AS account_id,
TRY_CAST(doc ->> '$.customer_id' AS BIGINT) AS customer_id,
doc ->> '$.account_type' AS account_type,
doc ->> '$.status' AS status,
TRY_CAST(doc ->> '$.balance' AS DECIMAL(12, 2)) AS balance,
doc ->> '$.branch' AS branch,
TRY_CAST(regexp_extract(doc ->> '$.updated_at', '^\d{4}-.*') AS TIMESTAMP) AS updated_at
