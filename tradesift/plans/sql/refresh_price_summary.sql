WITH final AS (
    SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country, year, price
    FROM {{upsert_revisions}}
)
SELECT country, year, count(*) AS n,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM final
WHERE country <> '' AND year IS NOT NULL AND isfinite(price)
GROUP BY country, year
