SELECT year, avg(price) AS avg_price, count(*) AS n
FROM {{home_prices}}
GROUP BY year
