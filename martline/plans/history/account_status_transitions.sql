SELECT date_trunc('month', instant)::DATE AS month, from_status, to_status, count(*) AS transitions,
    count(DISTINCT account_id) AS accounts
FROM (
    SELECT DISTINCT a.account_id, a.valid_to AS instant, a.status AS from_status, b.status AS to_status
    FROM account_versions a
    JOIN account_versions b ON b.account_id = a.account_id AND b.valid_from = a.valid_to AND b.status != a.status
)
GROUP BY ALL
