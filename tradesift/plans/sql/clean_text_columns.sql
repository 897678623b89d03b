SELECT line_id,
    coalesce(country, 'Unknown') AS country,
    coalesce(commodity_code, 'Unknown') AS commodity_code,
    coalesce(commodity, 'Unknown') AS commodity,
    coalesce(flow, 'Unknown') AS flow,
    coalesce(unit, 'Unknown') AS unit,
    coalesce(category, 'Unknown') AS category
FROM {{cleaner_lines}}
WHERE n_fields >= 10 AND NOT is_header
