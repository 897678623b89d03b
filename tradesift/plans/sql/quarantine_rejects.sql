SELECT line_id, file_name, status, line
FROM {{cleaner_lines}}
WHERE status IN ('PARSE_ERROR', 'BAD_YEAR')
