-- Typed records with text trimmed, and nulls for blanks, NaN and infinities.
SELECT record_id,
    nullif(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS country,
    year,
    nullif(regexp_replace(commodity_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
        AS commodity_code,
    nullif(regexp_replace(commodity, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS commodity,
    nullif(regexp_replace(flow, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS flow,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(weight), weight, NULL) AS weight,
    nullif(regexp_replace(unit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS unit,
    if(isfinite(amount), amount, NULL) AS amount,
    nullif(regexp_replace(category, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS category,
    loaded_at
FROM trade_records
