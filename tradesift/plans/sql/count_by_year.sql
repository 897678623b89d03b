SELECT year, count(*) AS n
FROM {{plain_lines}}
WHERE n_fields = 10 AND year IS NOT NULL
GROUP BY year
