SELECT midnight::DATE AS as_of_date, branch, status, count(*) AS versions,
    coalesce(sum(balance), 0)::DECIMAL(38, 2) AS total_balance
FROM generate_series(TIMESTAMP '2026-04-01', TIMESTAMP '2026-07-10', INTERVAL 1 DAY) AS days (midnight)
JOIN account_versions ON valid_from <= midnight AND midnight < coalesce(valid_to, 'infinity')
GROUP BY ALL
