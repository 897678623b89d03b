SELECT record_id, commodity_code,
    price / weight AS unit_value,
    median(price / weight) OVER (PARTITION BY commodity_code) AS median_unit_value
FROM {{tidy_records}}
WHERE price > 0 AND weight > 0 AND commodity_code <> 'TOTAL'
QUALIFY unit_value / median_unit_value NOT BETWEEN 0.1 AND 10
