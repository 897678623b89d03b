SELECT line_id,
    coalesce(price, -1) AS price,
    coalesce(weight, -1) AS weight,
    coalesce(amount, -1) AS amount
FROM {{cleaner_lines}}
WHERE n_fields >= 10 AND NOT is_header
