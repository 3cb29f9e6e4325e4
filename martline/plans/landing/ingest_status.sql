SELECT file_path,
    CASE
        WHEN bool_or(event_type = 'LOADED') THEN 'LOADED'
        WHEN bool_or(event_type = 'LOAD_FAILED') THEN 'FAILED'
        WHEN bool_or(event_type = 'NOTIFIED') THEN 'PENDING'
        ELSE 'MISSED'
    END AS state,
    min(event_time) FILTER (event_type = 'CREATED') AS created_at,
    min(event_time) FILTER (event_type = 'LOADED') AS loaded_at,
    count(DISTINCT event_id) FILTER (event_type = 'LOADED') AS load_count,
    coalesce(
        max(event_time) FILTER (event_type = 'CREATED') > max(event_time) FILTER (event_type = 'LOADED'), false
    ) AS changed_since_load
FROM file_events
WHERE $is_selected_file
GROUP BY file_path
