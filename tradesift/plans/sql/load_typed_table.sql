SELECT line_id, file_name,
    country, year, commodity_code, commodity, flow, price, weight, unit, amount, category
FROM {{cleaner_lines}}
WHERE status = 'EMITTED'
