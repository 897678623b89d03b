SELECT file_name,
    count(*) AS n_lines,
    count(*) FILTER (status = 'EMITTED') AS n_emitted,
    count(*) FILTER (status IN ('PARSE_ERROR', 'BAD_YEAR')) AS n_rejected,
    n_emitted > 0 AND 100 * n_rejected <= 5 * (n_emitted + n_rejected) AS passed
FROM {{cleaner_lines}}
GROUP BY file_name
