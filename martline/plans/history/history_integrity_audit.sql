WITH versions AS (
    SELECT *, row_number() OVER () AS id, coalesce(valid_to, 'infinity') AS ends, (valid_from < ends) IS TRUE AS is_good
    FROM account_versions
    WHERE account_id IS NOT NULL
),
compared AS (
    SELECT v.account_id, v.id, v.is_current, v.valid_to, v.is_good,
        bool_or(o.valid_from < v.ends AND v.valid_from < o.ends) AS overlaps_other,
        bool_or(o.valid_from > v.ends) AND NOT bool_or(o.valid_from <= v.ends AND v.ends < o.ends) AS gap_follows
    FROM versions v
    LEFT JOIN (SELECT * FROM versions WHERE is_good) o ON o.account_id = v.account_id AND o.id != v.id
    GROUP BY ALL
),
counted AS (
    SELECT account_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
        count(*) FILTER (is_current != (valid_to IS NULL)) AS flag_mismatches,
        count(*) FILTER (NOT is_good) AS bad_intervals,
        count(*) FILTER (is_good AND overlaps_other) AS overlapping,
        count(DISTINCT valid_to) FILTER (is_good AND gap_follows) AS gaps
    FROM compared
    GROUP BY account_id
)
SELECT *, current_versions = 1 AND greatest(flag_mismatches, bad_intervals, overlapping, gaps) = 0 AS is_sound
FROM counted
