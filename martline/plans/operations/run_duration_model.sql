SELECT name, count(*) AS runs,
    if(count(DISTINCT rows_staged) > 1, regr_intercept(seconds, rows_staged), NULL) AS base_seconds,
    if(count(DISTINCT rows_staged) > 1, regr_slope(seconds, rows_staged), NULL) AS seconds_per_row,
    CASE WHEN seconds_per_row > 0 THEN (60 - base_seconds) / seconds_per_row END AS rows_per_minute
FROM (SELECT *, epoch(completed_time - scheduled_time) AS seconds FROM task_runs)
WHERE state = 'SUCCEEDED' AND rows_staged IS NOT NULL AND seconds >= 0
GROUP BY name
