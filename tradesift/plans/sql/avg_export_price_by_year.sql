SELECT year, avg(price) AS avg_price, count(*) AS n
FROM {{home_prices}}
WHERE lower(flow) = 'export'
GROUP BY year
