(
    SELECT *
    FROM $snapshots
    WHERE account_id IS NOT NULL AND updated_at IS NOT NULL
        AND status IS NOT NULL AND balance IS NOT NULL AND branch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, updated_at ORDER BY row_id DESC) = 1
)
