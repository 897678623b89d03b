WITH records AS (
    SELECT * FROM {{tidy_records}}
), home AS (
    SELECT * FROM records WHERE lower(country) IN ('brazil', 'brasil')
), priced AS (
    SELECT * FROM home WHERE year IS NOT NULL AND price IS NOT NULL
)
SELECT 'count_for_country' AS report, 'Brazil_transactions' AS report_key, count(*) AS n,
    NULL::DOUBLE AS avg_price, NULL::DOUBLE AS low, NULL::DOUBLE AS high
FROM home HAVING count(*) > 0
UNION ALL
SELECT 'count_by_year', year::VARCHAR, count(*), NULL, NULL, NULL
FROM records WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'count_by_category', category, count(*), NULL, NULL, NULL
FROM records WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'count_by_flow', flow, count(*), NULL, NULL, NULL
FROM records WHERE flow IS NOT NULL GROUP BY flow
UNION ALL
SELECT 'avg_price_by_year', year::VARCHAR, count(*), avg(price), NULL, NULL
FROM priced GROUP BY year
UNION ALL
SELECT 'avg_export_price_by_year', year::VARCHAR, count(*), avg(price), NULL, NULL
FROM priced WHERE lower(flow) = 'export' GROUP BY year
UNION ALL
SELECT 'price_extremes', 'min', NULL, NULL, min(price), min(price)
FROM priced WHERE year = 2016 GROUP BY year
UNION ALL
SELECT 'price_extremes', 'max', NULL, NULL, max(price), max(price)
FROM priced WHERE year = 2016 GROUP BY year
UNION ALL
SELECT 'amount_range_by_year_country', year || ',' || country, NULL, NULL, min(amount), max(amount)
FROM records WHERE year IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL
GROUP BY year, country
