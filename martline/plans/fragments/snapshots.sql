(SELECT *, $account_fields FROM accounts_raw)
