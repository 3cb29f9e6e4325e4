SELECT account_id, s.row_id,
    CASE
        WHEN count(v.account_id) = 0 THEN 'new'
        WHEN bool_or(v.status != s.status OR v.balance != s.balance OR v.branch != s.branch) THEN 'changed'
        WHEN bool_or(
            (v.status IS NULL) != (s.status IS NULL)
            OR (v.balance IS NULL) != (s.balance IS NULL)
            OR (v.branch IS NULL) != (s.branch IS NULL)
        ) THEN 'hidden_by_null'
        WHEN bool_or(
            v.customer_id IS DISTINCT FROM s.customer_id OR v.account_type IS DISTINCT FROM s.account_type
        ) THEN 'untracked_change'
        ELSE 'unchanged'
    END AS verdict,
    coalesce(bool_or(s.updated_at < v.valid_from), false) AS is_late
FROM $latest_snapshots s LEFT JOIN (SELECT * FROM account_versions WHERE is_current) v USING (account_id)
GROUP BY account_id, s.row_id
