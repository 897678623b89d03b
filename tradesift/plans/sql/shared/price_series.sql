-- The priced details of plausible years, with the flow in lower case.
SELECT country, lower(flow) AS flow, year, price
FROM {{detail_records}}
WHERE country IS NOT NULL AND flow IS NOT NULL AND price IS NOT NULL AND year BETWEEN 1900 AND 2100
