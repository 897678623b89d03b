SELECT
    row_number() OVER (ORDER BY year NULLS FIRST, country NULLS FIRST, record_id) AS row_position,
    record_id, year, country
FROM trade_records
