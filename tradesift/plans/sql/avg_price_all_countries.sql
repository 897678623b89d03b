WITH means AS (
    SELECT country, flow, year, count(*) AS n, avg(price) AS avg_price
    FROM {{price_series}}
    GROUP BY ALL
)
SELECT this.*, this.avg_price / earlier.avg_price AS growth
FROM means AS this
LEFT JOIN means AS earlier
    ON earlier.country = this.country AND earlier.flow = this.flow
    AND earlier.year = this.year - 1 AND earlier.avg_price > 0
