SELECT line_id, file_name, line FROM trade_lines WHERE len(string_split(line, ';')) = 10
