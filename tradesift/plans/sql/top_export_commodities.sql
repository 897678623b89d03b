WITH totals AS (
    SELECT country, year, commodity_code, sum(price) AS total_price
    FROM {{export_records}}
    WHERE commodity_code IS NOT NULL
    GROUP BY ALL
)
SELECT country, year,
    (row_number() OVER (
        PARTITION BY country, year ORDER BY total_price DESC, commodity_code
    ))::INTEGER AS place,
    commodity_code,
    total_price,
    total_price / sum(total_price) OVER (PARTITION BY country, year) AS share
FROM totals
QUALIFY place <= 10
