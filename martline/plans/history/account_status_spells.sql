WITH intervals AS (
    SELECT account_id, status, valid_from, max(coalesce(valid_to, 'infinity')) AS ends, count(*) AS versions
    FROM account_versions
    WHERE account_id IS NOT NULL AND status IS NOT NULL AND valid_from < coalesce(valid_to, 'infinity')
    GROUP BY ALL
),
marked AS (
    SELECT *, valid_from > max(ends) OVER (
        PARTITION BY account_id, status ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS after_gap
    FROM intervals
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY account_id, status ORDER BY valid_from) AS spell
    FROM marked
)
SELECT account_id, status, min(valid_from) AS spell_from, nullif(max(ends), 'infinity') AS spell_to,
    sum(versions)::BIGINT AS versions
FROM numbered
GROUP BY account_id, status, spell
