SELECT deployment, name, scheduled_time + INTERVAL 1 MINUTE AS first_missed,
    lead(scheduled_time) OVER (PARTITION BY deployment, name ORDER BY scheduled_time) AS resumed_at,
    coalesce(
        date_sub('minute', scheduled_time, resumed_at) - 1, date_sub('minute', scheduled_time, max(scheduled_time) OVER ())
    ) AS missed_minutes
FROM task_runs
QUALIFY missed_minutes > 0
