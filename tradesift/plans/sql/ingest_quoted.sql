SELECT line_id,
    trimmed[1] AS country,
    trimmed[2] AS year,
    trimmed[3] AS commodity_code,
    trimmed[4] AS commodity,
    trimmed[5] AS flow,
    trimmed[6] AS price,
    trimmed[7] AS weight,
    trimmed[8] AS unit,
    trimmed[9] AS amount,
    trimmed[10] AS category,
    n_fields::INTEGER AS n_fields
FROM {{cleaner_lines}}
WHERE n_fields >= 10 AND NOT is_header
