-- Outside the plain range, a number is rewritten as its significant digits and a power of ten.
WITH records AS (
    SELECT year,
        list_transform(
            [country, commodity_code, commodity, flow, unit, category],
            lambda v: replace(nullif(regexp_replace(
                regexp_replace(replace(v, '"', ''), '[\r\n]', ' ', 'g'),
                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
            ), ''), ';', ' ')
        ) AS texts,
        [price, weight, amount] AS numbers
    FROM trade_records
    WHERE year BETWEEN 1900 AND 2100
), written AS (
    SELECT year,
        list_transform(texts, lambda v: coalesce(v, 'Unknown')) AS t,
        list_transform(
            list_transform(numbers, lambda x: {
                'x': x,
                'digits': replace(split_part(abs(x)::VARCHAR, 'e', 1), '.', ''),
                'whole': length(regexp_extract(abs(x)::VARCHAR, '^[0-9]*')),
                'power': coalesce(TRY_CAST(split_part(x::VARCHAR, 'e', 2) AS INTEGER), 0)
            }),
            lambda v: CASE
                WHEN v.x IS NULL OR NOT isfinite(v.x) THEN '-1'
                WHEN v.x = 0 OR (abs(v.x) >= 1e-3 AND abs(v.x) < 1e7) THEN v.x::VARCHAR
                ELSE if(v.x < 0, '-', '') || trim(v.digits, '0')[1] || '.'
                    || coalesce(nullif(trim(v.digits, '0')[2:], ''), '0') || 'E'
                    || (v.power + v.whole - 1 - length(v.digits) + length(ltrim(v.digits, '0')))
            END
        ) AS n
    FROM records
)
SELECT concat_ws(';', t[1], year, t[2], t[3], t[4], n[1], n[2], t[5], n[3], t[6]) AS line
FROM written
