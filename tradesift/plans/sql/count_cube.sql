SELECT
    ['year,category,flow', 'year,category', 'year,flow', 'year',
     'category,flow', 'category', 'flow', 'total'][grouping(year, category, flow) + 1]
        AS grouped_by,
    year, category, flow, count(*) AS n
FROM {{tidy_records}}
GROUP BY CUBE (year, category, flow)
HAVING count(*) > 0
