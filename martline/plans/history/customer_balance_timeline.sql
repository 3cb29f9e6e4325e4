WITH intervals AS (
    SELECT * FROM account_versions WHERE customer_id IS NOT NULL AND valid_from < coalesce(valid_to, 'infinity')
),
instants AS (SELECT DISTINCT customer_id, unnest([valid_from, valid_to]) AS instant FROM intervals),
levels AS (
    SELECT i.customer_id, instant, count(v.valid_from) AS versions,
        coalesce(sum(balance), 0)::DECIMAL(38, 2) AS total_balance
    FROM instants i
    LEFT JOIN intervals v
        ON v.customer_id = i.customer_id AND v.valid_from <= instant AND instant < coalesce(v.valid_to, 'infinity')
    WHERE instant IS NOT NULL
    GROUP BY ALL
),
turns AS (
    SELECT *, struct_pack(versions, total_balance) AS level
    FROM levels
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY customer_id ORDER BY instant)
)
SELECT customer_id, instant AS valid_from, lead(instant) OVER (PARTITION BY customer_id ORDER BY instant) AS valid_to,
    versions, total_balance
FROM turns
QUALIFY versions > 0
