SELECT file_name, line_number, if(line = '', 0, len(string_split(line, ';')))::INTEGER AS n_fields
FROM {{scan_lines}}
WHERE n_fields <> 10
