SELECT * EXCLUDE (loaded_at)
FROM trade_records
WHERE record_id IN (
    SELECT record_id
    FROM {{tidy_records}}
    WHERE lower(country) IN ('brazil', 'brasil') AND lower(flow) = 'export' AND year = 2016
        AND price IS NOT NULL
)
