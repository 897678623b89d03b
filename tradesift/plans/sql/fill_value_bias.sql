SELECT country, year,
    count(*) AS n,
    count(*) FILTER (trimmed[6] = '-1') AS n_filled,
    avg(price) AS avg_with_fill,
    avg(price) FILTER (trimmed[6] <> '-1') AS avg_without_fill
FROM {{plain_archive}}
WHERE n_fields = 10 AND country IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
GROUP BY country, year
