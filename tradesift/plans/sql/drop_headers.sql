SELECT line_id, file_name, line FROM {{plain_lines}} WHERE NOT is_header
