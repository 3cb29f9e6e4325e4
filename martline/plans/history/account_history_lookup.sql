SELECT * EXCLUDE (customer_id, account_type), rank() OVER (ORDER BY valid_from NULLS LAST) AS position
FROM account_versions
WHERE account_id = 3005
