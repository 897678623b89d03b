SELECT year, country, lower(unit) AS unit, count(*) AS n,
    min(amount) AS min_amount, max(amount) AS max_amount, sum(amount) AS total_amount
FROM {{detail_records}}
WHERE year IS NOT NULL AND country IS NOT NULL AND unit IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
