SELECT account_id, customer_id, account_type, status, balance, branch,
    updated_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM $snapshots
