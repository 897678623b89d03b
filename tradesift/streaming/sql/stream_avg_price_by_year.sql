SELECT year, count(*) AS n, avg(price) AS avg_price,
    count(*) FILTER (lower(flow) = 'export') AS n_export,
    avg(price) FILTER (lower(flow) = 'export') AS avg_export_price
FROM {{home_prices}}
GROUP BY year
