WITH weighted AS (
    SELECT *, epoch(least(valid_to, first_day + INTERVAL 1 MONTH) - greatest(valid_from, first_day)) AS seconds
    FROM (
        SELECT *, unnest(generate_series(TIMESTAMP '2026-04-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS first_day
        FROM account_versions
        WHERE account_id IS NOT NULL AND valid_from IS NOT NULL AND balance IS NOT NULL
    )
)
SELECT account_id, first_day::DATE AS month, sum(seconds) / 86400 AS covered_days,
    sum(balance * seconds) / sum(seconds) AS average_balance, min(balance) AS min_balance, max(balance) AS max_balance
FROM weighted
WHERE seconds > 0
GROUP BY ALL
