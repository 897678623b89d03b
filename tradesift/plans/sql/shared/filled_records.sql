-- The accepted lines, with fill values for what is missing.
SELECT line_id,
    coalesce(country, 'Unknown') AS country,
    year,
    coalesce(commodity_code, 'Unknown') AS commodity_code,
    coalesce(commodity, 'Unknown') AS commodity,
    coalesce(flow, 'Unknown') AS flow,
    coalesce(price, -1) AS price,
    coalesce(weight, -1) AS weight,
    coalesce(unit, 'Unknown') AS unit,
    coalesce(amount, -1) AS amount,
    coalesce(category, 'Unknown') AS category
FROM {{cleaner_lines}}
WHERE status = 'EMITTED'
