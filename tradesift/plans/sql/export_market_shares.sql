WITH cells AS (
    SELECT year, category, country, sum(price) AS exports
    FROM {{export_records}}
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    exports / sum(exports) OVER (PARTITION BY year, category) AS market_share,
    market_share / (
        sum(exports) OVER (PARTITION BY year, country) / sum(exports) OVER (PARTITION BY year)
    ) AS specialisation
FROM cells
