SELECT category, count(*) AS n
FROM {{plain_lines}}
WHERE n_fields = 10 AND lower(category) <> 'category'
GROUP BY category
