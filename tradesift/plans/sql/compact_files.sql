SELECT line FROM archive_lines
