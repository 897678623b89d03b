SELECT year, count(*) AS n,
    quantile_cont(price, 0.25) AS p25,
    quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75
FROM {{detail_records}}
WHERE lower(country) IN ('brazil', 'brasil') AND year IS NOT NULL AND price IS NOT NULL
GROUP BY year
