-- The priced lines of the home country, as the reports read them.
SELECT year, flow, price, line
FROM {{plain_lines}}
WHERE n_fields = 10 AND lower(country) IN ('brazil', 'brasil')
    AND year IS NOT NULL AND price IS NOT NULL
