SELECT 'Brazil_transactions' AS label, count(*) AS n
FROM {{plain_lines}}
WHERE n_fields = 10 AND lower(country) IN ('brazil', 'brasil')
HAVING count(*) > 0
