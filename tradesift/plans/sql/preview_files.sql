SELECT file_name,
    (row_number() OVER (PARTITION BY file_name ORDER BY line_id))::INTEGER AS line_number,
    string_split(line, ';') AS fields
FROM archive_lines
QUALIFY line_number <= 5
