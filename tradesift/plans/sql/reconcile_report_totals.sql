WITH lines AS (
    SELECT *, n_fields = 10 AS whole, lower(country) IN ('brazil', 'brasil') AS home
    FROM {{plain_lines}}
)
SELECT file_name,
    count(year) FILTER (whole) AS n_year,
    count(*) FILTER (whole AND lower(category) <> 'category') AS n_category,
    count(*) FILTER (whole AND lower(flow) <> 'flow') AS n_flow,
    count(*) FILTER (whole AND home) AS n_country,
    count(price) FILTER (whole AND home AND year IS NOT NULL) AS n_priced,
    n_year = n_category AND n_year = n_flow AND n_priced = n_country AS agree
FROM lines
GROUP BY file_name
