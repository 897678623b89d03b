SELECT * EXCLUDE (loaded_at)
FROM (SELECT unnest(['min', 'max']) AS extreme, * FROM {{detail_records}})
WHERE country IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, year, extreme ORDER BY if(extreme = 'min', price, -price), record_id
) = 1
