SELECT first(record_id ORDER BY loaded_at, record_id) AS record_id,
    country, year, commodity_code, commodity, flow, price, weight, unit, amount, category,
    count(*) AS n_copies
FROM {{tidy_records}}
GROUP BY ALL
