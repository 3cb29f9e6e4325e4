WITH accepted AS (
    SELECT *
    FROM $snapshots
    WHERE account_id IS NOT NULL AND updated_at IS NOT NULL AND status IS NOT NULL
    QUALIFY (updated_at <= max(updated_at) OVER (
        PARTITION BY account_id ORDER BY load_time, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT row_id, account_id, updated_at AS changed_at,
    lag(status) OVER (PARTITION BY account_id ORDER BY load_time, row_id) AS old_status, status AS new_status
FROM accepted
QUALIFY old_status != new_status
