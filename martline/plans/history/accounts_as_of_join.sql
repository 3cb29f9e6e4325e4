SELECT l.*, v.account_id IS NOT NULL AS found, status, balance, branch, valid_from, valid_to
FROM account_lookups l
LEFT JOIN account_versions v
    ON v.account_id = l.account_id AND valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
