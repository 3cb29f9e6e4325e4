(
    -- The table "history" after each day of the table "arrivals", whose ties are broken by row_id.
    WITH RECURSIVE batches AS (
        SELECT dense_rank() OVER (ORDER BY day) AS batch, *
        FROM arrivals
        QUALIFY account_id IS NULL
            OR row_number() OVER (PARTITION BY day, account_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
    ),
    states AS (
        -- A row of nulls keeps the recursion going while the history is empty.
        SELECT 1::BIGINT AS batch, * FROM (FROM history UNION ALL BY NAME SELECT NULL::BOOLEAN AS is_current)
        UNION ALL (
            WITH compared AS (
                SELECT v.*, b.updated_at,
                    v.is_current AND (v.status != b.status OR v.balance != b.balance OR v.branch != b.branch) IS TRUE
                        AS expires
                FROM states v LEFT JOIN batches b USING (batch, account_id)
                WHERE batch IN (SELECT batch FROM batches)
            )
            SELECT batch + 1, account_id, customer_id, account_type, status, balance, branch, valid_from,
                if(expires, updated_at, valid_to), is_current AND NOT expires
            FROM compared
            UNION ALL
            SELECT batch + 1, account_id, customer_id, account_type, status, balance, branch, updated_at, NULL, true
            FROM batches
            SEMI JOIN compared USING (batch)
            ANTI JOIN (SELECT account_id FROM compared WHERE is_current AND NOT expires) USING (account_id)
        )
    )
    SELECT * EXCLUDE (batch) FROM states WHERE batch = (SELECT max(batch) FROM states) AND is_current IS NOT NULL
)
