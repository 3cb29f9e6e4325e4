SELECT *
FROM account_versions
WHERE valid_from <= TIMESTAMP '2026-07-03' AND coalesce(valid_to, 'infinity') > TIMESTAMP '2026-07-03'
