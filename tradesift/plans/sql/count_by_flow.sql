SELECT flow, count(*) AS n
FROM {{plain_lines}}
WHERE n_fields = 10 AND lower(flow) <> 'flow'
GROUP BY flow
