SELECT country, year, commodity_code, flow,
    count(*) AS n_records,
    count(DISTINCT [price, weight, amount]) AS n_versions,
    min(price) AS min_price,
    max(price) AS max_price
FROM {{tidy_records}}
WHERE country IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL AND commodity_code <> 'TOTAL'
GROUP BY country, year, commodity_code, flow
HAVING n_versions > 1
