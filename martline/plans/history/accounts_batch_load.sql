WITH batch AS (
    SELECT * FROM $latest_snapshots
    UNION ALL BY NAME
    SELECT * FROM $snapshots WHERE account_id IS NULL
),
compared AS (
    SELECT v.*, b.updated_at,
        (v.is_current AND (v.status != b.status OR v.balance != b.balance OR v.branch != b.branch)) IS TRUE AS expires
    FROM account_versions v LEFT JOIN batch b USING (account_id)
)
SELECT account_id, customer_id, account_type, status, balance, branch, valid_from,
    if(expires, updated_at, valid_to) AS valid_to, is_current AND NOT expires AS is_current
FROM compared
UNION ALL
SELECT account_id, customer_id, account_type, status, balance, branch, updated_at, NULL, true
FROM batch ANTI JOIN (SELECT account_id FROM compared WHERE is_current AND NOT expires) USING (account_id)
