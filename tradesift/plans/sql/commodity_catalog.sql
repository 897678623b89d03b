WITH coded AS (
    SELECT *,
        count(commodity) OVER (PARTITION BY commodity_code, commodity) AS n_commodity,
        count(category) OVER (PARTITION BY commodity_code, category) AS n_category
    FROM {{tidy_records}}
    WHERE commodity_code <> 'TOTAL'
)
SELECT commodity_code,
    first(commodity ORDER BY n_commodity DESC, commodity) AS commodity,
    first(category ORDER BY n_category DESC, category) AS category,
    count(DISTINCT commodity) AS n_wordings,
    min(year) FILTER (year BETWEEN 1900 AND 2100) AS first_year,
    max(year) FILTER (year BETWEEN 1900 AND 2100) AS last_year,
    count(*) AS n_records
FROM coded
GROUP BY commodity_code
