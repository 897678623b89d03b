WITH split AS (
    SELECT line_id,
        string_split(line, ',') AS fields,
        list_transform(fields, lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
            AS trimmed
    FROM fire_lines
), parsed AS (
    SELECT *,
        list_transform(trimmed, lambda v: nullif(v, '')) AS texts,
        list_transform(trimmed, lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER)
        END) AS integers,
        list_transform(trimmed, lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(v AS DOUBLE))
            THEN TRY_CAST(v AS DOUBLE)
        END) AS numbers
    FROM split
)
SELECT line_id,
    integers[1] AS x,
    integers[2] AS y,
    lower(texts[3]) AS month,
    lower(texts[4]) AS day,
    numbers[5] AS ffmc,
    numbers[6] AS dmc,
    numbers[7] AS dc,
    numbers[8] AS isi,
    numbers[9] AS temperature,
    numbers[10] AS humidity,
    numbers[11] AS wind,
    numbers[12] AS rain,
    numbers[13] AS area
FROM parsed
WHERE len(fields) = 13 AND lower(texts[3]) IN (
    'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'
)
