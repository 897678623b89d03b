WITH sides AS (
    SELECT 'before' AS side, country, year, price,
        record_id IN (SELECT record_id FROM trade_revisions) AS revised
    FROM trade_records
    UNION ALL
    SELECT 'after', country, year, price, revision_id IS NOT NULL
    FROM {{upsert_revisions}}
), priced AS (
    SELECT * REPLACE (regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country)
    FROM sides
    WHERE year IS NOT NULL AND isfinite(price)
)
SELECT country, year,
    count(*) FILTER (side = 'before' AND revised) AS n_superseded,
    count(*) FILTER (side = 'before') AS n_before,
    count(*) FILTER (side = 'after') AS n_after,
    sum(if(side = 'before', price, 0)) AS total_before,
    sum(if(side = 'after', price, 0)) AS total_after
FROM priced
WHERE country <> ''
GROUP BY country, year
HAVING bool_or(revised)
