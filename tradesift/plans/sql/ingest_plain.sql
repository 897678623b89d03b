SELECT line_id,
    fields[1] AS country,
    fields[2] AS year,
    fields[3] AS commodity_code,
    fields[4] AS commodity,
    fields[5] AS flow,
    fields[6] AS price,
    fields[7] AS weight,
    fields[8] AS unit,
    fields[9] AS amount,
    fields[10] AS category
FROM {{plain_lines}}
WHERE n_fields = 10 AND NOT is_header
