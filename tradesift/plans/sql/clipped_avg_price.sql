WITH RECURSIVE kept AS (
    SELECT 0 AS pass, year, flow, price, count(*) OVER (PARTITION BY year, flow) AS n
    FROM {{detail_records}}
    WHERE year IS NOT NULL AND flow IS NOT NULL AND price IS NOT NULL
    UNION ALL
    SELECT pass + 1, year, flow, price, n
    FROM kept
    WHERE pass < 5
    WINDOW peers AS (PARTITION BY year, flow)
    QUALIFY min(price) OVER peers = max(price) OVER peers
        OR abs(price - avg(price) OVER peers) <= 3 * stddev_samp(price) OVER peers
)
SELECT year, flow, n, count(*) AS n_kept, avg(price) AS avg_price
FROM kept
WHERE pass = 5
GROUP BY year, flow, n
