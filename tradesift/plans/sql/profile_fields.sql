WITH names AS (
    SELECT unnest(range(1, 11)) AS place, unnest([
        'country', 'year', 'commodity_code', 'commodity', 'flow',
        'price', 'weight', 'unit', 'amount', 'category'
    ]) AS field_name
), cells AS (
    SELECT unnest(range(1, 11)) AS place, unnest(trimmed) AS cell, unnest([
        false, year IS NULL OR year NOT BETWEEN 1900 AND 2100, false, false, false,
        price IS NULL, weight IS NULL, false, amount IS NULL, false
    ]) AS fails
    FROM {{plain_lines}}
    WHERE n_fields = 10 AND lower(trimmed[1]) <> 'country'
)
SELECT field_name,
    count(cell) AS n_values,
    count(*) FILTER (cell = '') AS n_blank,
    count(*) FILTER (cell <> '' AND fails) AS n_invalid,
    count(DISTINCT nullif(cell, '')) AS n_distinct,
    coalesce(max(length(cell)), 0)::INTEGER AS max_length
FROM names LEFT JOIN cells USING (place)
GROUP BY field_name
