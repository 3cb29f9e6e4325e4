SELECT file_path, line_no, line, file_lines, count(*) OVER (PARTITION BY file_path) AS file_malformed
FROM (
    SELECT *, count(*) OVER (PARTITION BY file_path) AS file_lines
    FROM (SELECT DISTINCT * FROM landing_lines WHERE $is_selected_file)
)
WHERE NOT regexp_full_match(line, '[ \t\r]*') AND NOT json_valid(line)
