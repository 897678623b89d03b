SELECT line_id, country, year, price
FROM {{plain_lines}}
WHERE n_fields = 10 AND country IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
