SELECT coalesce(month, 'all') AS month, count(*) AS n, avg(temperature) AS avg_temperature
FROM {{fire_load_table}}
WHERE temperature IS NOT NULL
GROUP BY ROLLUP (month)
HAVING count(*) > 0
