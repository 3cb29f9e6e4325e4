WITH openings AS (
    SELECT *, struct_pack(status, balance, branch) AS tracked
    FROM $complete_snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY updated_at)
)
SELECT account_id, customer_id, account_type, status, balance, branch, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
FROM openings
