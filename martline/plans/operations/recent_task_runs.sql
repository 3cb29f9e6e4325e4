SELECT * EXCLUDE (rows_staged),
    row_number() OVER (PARTITION BY deployment, name ORDER BY scheduled_time DESC, run_id DESC) AS position
FROM task_runs
WHERE scheduled_time >= (SELECT max(scheduled_time) FROM task_runs) - INTERVAL 2 HOUR
