WITH versions AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM account_versions),
candidates AS (
    SELECT * FROM versions
    UNION ALL
    SELECT s.account_id, s.customer_id, s.account_type, s.status, s.balance, s.branch, s.updated_at,
        v.valid_to, v.is_current, v.id
    FROM versions v
    JOIN $complete_snapshots s
        ON s.account_id = v.account_id AND v.valid_from < s.updated_at AND s.updated_at < v.valid_to
),
pieces AS (
    SELECT *, struct_pack(status, balance, branch) AS tracked
    FROM candidates
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT account_id, customer_id, account_type, status, balance, branch, valid_from,
    coalesce(lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from), valid_to) AS valid_to, is_current
FROM pieces
