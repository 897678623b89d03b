SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_number, line
FROM trade_lines
