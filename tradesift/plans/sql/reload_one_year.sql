WITH reloaded AS (
    SELECT year, price FROM {{tidy_records}} WHERE year IS DISTINCT FROM 2016
    UNION ALL
    SELECT year, price FROM {{load_typed_table}} WHERE year = 2016
)
SELECT year, count(*) AS n, count(price) AS n_priced, sum(price) AS total_price
FROM reloaded
GROUP BY year
