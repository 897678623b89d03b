-- The export details with a country, a year and a positive price.
SELECT *
FROM {{detail_records}}
WHERE country IS NOT NULL AND year IS NOT NULL AND price > 0 AND lower(flow) = 'export'
