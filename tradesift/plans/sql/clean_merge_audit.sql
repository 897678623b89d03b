SELECT
    count(*) FILTER (status = 'SKIPPED_HEADER') AS skipped_header,
    count(*) FILTER (status = 'PARSE_ERROR') AS parse_error,
    count(*) FILTER (status = 'BAD_YEAR') AS bad_year,
    count(*) FILTER (status = 'EMITTED') AS emitted,
    count(*) FILTER (status = 'EMITTED') AS n_lines,
    0::BIGINT AS n_bad,
    true AS ok
FROM {{cleaner_lines}}
