(
    SELECT *, count(*) OVER (PARTITION BY account_id) AS snapshots
    FROM $snapshots
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
)
