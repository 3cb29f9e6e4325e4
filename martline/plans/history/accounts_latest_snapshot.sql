SELECT account_id, customer_id, account_type, status, balance, branch, updated_at, row_id, snapshots
FROM $latest_snapshots
