SELECT *,
    CASE
        WHEN loaded_at IS NULL THEN 'overdue'
        WHEN epoch(loaded_at - created_at) < 60 THEN 'on_time'
        ELSE 'slow'
    END AS verdict
FROM (
    SELECT event_id, file_path, event_time AS created_at, (
        SELECT min(l.event_time)
        FROM file_events l
        WHERE l.file_path = c.file_path AND l.event_type = 'LOADED'
            AND l.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 10 MINUTE
    ) AS loaded_at
    FROM (SELECT DISTINCT * FROM file_events WHERE event_type = 'CREATED' AND $is_selected_file) c
)
