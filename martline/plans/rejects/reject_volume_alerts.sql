WITH hourly AS (
    SELECT date_trunc('hour', rejected_at) AS hour_start, source_table, error_message, count(*) AS rejects
    FROM rejected_records
    GROUP BY ALL
)
SELECT *, rejects >= 5 AND 8 * rejects > previous_24h AS alert
FROM (
    SELECT *, (
        SELECT count(*)
        FROM rejected_records r
        WHERE r.source_table = h.source_table AND r.error_message = h.error_message
            AND r.rejected_at >= h.hour_start - INTERVAL 24 HOUR AND r.rejected_at < h.hour_start
    ) AS previous_24h
    FROM hourly h
)
