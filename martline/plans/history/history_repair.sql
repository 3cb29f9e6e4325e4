WITH kept AS (
    SELECT * EXCLUDE (valid_to, is_current), struct_pack(status, balance, branch) AS tracked
    FROM account_versions
    WHERE account_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, valid_from
        ORDER BY valid_to DESC NULLS FIRST, balance DESC NULLS LAST, status DESC NULLS LAST, branch DESC NULLS LAST,
            customer_id DESC NULLS LAST, account_type DESC NULLS LAST
    ) = 1
),
openings AS (
    SELECT * FROM kept QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY valid_from)
)
SELECT * EXCLUDE (tracked), lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
