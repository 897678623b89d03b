SELECT country, commodity_code, flow,
    year + 1 AS first_missing,
    lead(year) OVER (PARTITION BY country, commodity_code, flow ORDER BY year) - 1 AS last_missing,
    last_missing - year AS n_years
FROM {{tidy_records}}
WHERE country IS NOT NULL AND flow IS NOT NULL AND commodity_code <> 'TOTAL'
    AND year BETWEEN 1900 AND 2100
QUALIFY n_years > 0
