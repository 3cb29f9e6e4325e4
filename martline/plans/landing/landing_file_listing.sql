SELECT file_path, min(landed_at) AS landed_at, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS size_bytes,
    regexp_full_match(file_path, '.*orders.*[.]json') AS for_orders,
    regexp_full_match(file_path, '.*accounts.*[.]json') AS for_accounts
FROM (SELECT DISTINCT * FROM landing_lines)
GROUP BY file_path
