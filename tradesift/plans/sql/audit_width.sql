SELECT count(*) AS n_lines,
    count(*) FILTER (len(string_split(line, ';')) <> 10) AS n_bad,
    n_bad = 0 AS ok
FROM archive_lines
