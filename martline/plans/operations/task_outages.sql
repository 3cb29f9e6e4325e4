WITH decided AS (
    SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER in_order AS successes,
        lead(scheduled_time) OVER in_order AS next_time
    FROM task_runs
    WHERE state IN ('SUCCEEDED', 'FAILED')
    WINDOW in_order AS (PARTITION BY deployment, name ORDER BY scheduled_time, run_id)
)
SELECT first(run_id ORDER BY scheduled_time, run_id) AS first_run_id, deployment, name,
    min(scheduled_time) AS started_at, max(scheduled_time) AS last_failed_at, count(*) AS failed_runs,
    first(error_message ORDER BY scheduled_time, run_id) AS first_error,
    last(next_time ORDER BY scheduled_time, run_id) AS recovered_at
FROM decided
WHERE state = 'FAILED'
GROUP BY deployment, name, successes
