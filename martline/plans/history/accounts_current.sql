SELECT account_id, customer_id, account_type, status, balance, branch, valid_from FROM account_versions WHERE is_current
