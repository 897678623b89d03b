SELECT country, year, flow,
    count(*) FILTER (is_subtotal) AS n_subtotals,
    count(*) FILTER (NOT is_subtotal) AS n_details,
    sum(price) FILTER (is_subtotal) AS subtotal_price,
    sum(price) FILTER (NOT is_subtotal) AS detail_price,
    CASE
        WHEN n_subtotals = 0 THEN 'no_subtotal'
        WHEN n_details = 0 THEN 'no_details'
        WHEN abs(subtotal_price - detail_price) <= 0.01 * abs(subtotal_price) THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM (SELECT *, commodity_code IS NOT DISTINCT FROM 'TOTAL' AS is_subtotal FROM {{tidy_records}})
WHERE country IS NOT NULL AND year IS NOT NULL AND flow IS NOT NULL AND price IS NOT NULL
GROUP BY country, year, flow
