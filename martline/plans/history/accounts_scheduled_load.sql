WITH history AS (SELECT * FROM account_versions), arrivals AS (SELECT load_time::DATE AS day, * FROM $snapshots)
SELECT * FROM $history_after_batches
