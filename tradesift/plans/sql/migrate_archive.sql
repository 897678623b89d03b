WITH sound AS (
    SELECT *
    FROM {{plain_archive}}
    WHERE n_fields = 10 AND year BETWEEN 1900 AND 2100
        AND price IS NOT NULL AND weight IS NOT NULL AND amount IS NOT NULL
        AND NOT contains(fields[6] || fields[7] || fields[9], ',')
)
SELECT line_id,
    nullif(country, 'Unknown') AS country,
    year,
    nullif(commodity_code, 'Unknown') AS commodity_code,
    nullif(commodity, 'Unknown') AS commodity,
    nullif(flow, 'Unknown') AS flow,
    if(trimmed[6] = '-1', NULL, price) AS price,
    if(trimmed[7] = '-1', NULL, weight) AS weight,
    nullif(unit, 'Unknown') AS unit,
    if(trimmed[9] = '-1', NULL, amount) AS amount,
    nullif(category, 'Unknown') AS category
FROM sound
