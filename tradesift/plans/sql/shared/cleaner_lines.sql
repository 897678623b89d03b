-- Raw lines as the cleaner sees them. Split at its quotes, a line is outside of quotes in every
-- other piece, and only there does a semicolon separate.
WITH split AS (
    SELECT *,
        string_split(array_to_string(list_transform(
            string_split(line, '"'),
            lambda piece, place: if(place % 2 = 1, replace(piece, ';', chr(10)), piece)
        ), ''), chr(10)) AS fields,
        list_transform(fields, lambda v: regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
            AS trimmed,
        lower(regexp_replace(
            replace(split_part(line, ';', 1), '"', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
        )) = 'country' AS is_header
    FROM trade_lines
), parsed AS (
    SELECT *,
        list_transform(trimmed, lambda v: replace(nullif(v, ''), ';', ' ')) AS texts,
        list_transform(trimmed, lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER)
        END) AS integers,
        list_transform(trimmed, lambda v: CASE
            WHEN regexp_full_match(replace(v, ',', '.'),
                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(replace(v, ',', '.') AS DOUBLE))
            THEN TRY_CAST(replace(v, ',', '.') AS DOUBLE)
        END) AS numbers
    FROM split
)
SELECT * EXCLUDE (texts, integers, numbers),
    len(fields) AS n_fields,
    CASE
        WHEN line = '' THEN NULL
        WHEN is_header THEN 'SKIPPED_HEADER'
        WHEN len(fields) < 10 THEN 'PARSE_ERROR'
        WHEN integers[2] BETWEEN 1900 AND 2100 THEN 'EMITTED'
        ELSE 'BAD_YEAR'
    END AS status,
    texts[1] AS country,
    integers[2] AS year,
    texts[3] AS commodity_code,
    texts[4] AS commodity,
    texts[5] AS flow,
    numbers[6] AS price,
    numbers[7] AS weight,
    texts[8] AS unit,
    numbers[9] AS amount,
    texts[10] AS category
FROM parsed
