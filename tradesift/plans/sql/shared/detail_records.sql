-- Tidied records without the subtotal rows.
SELECT * FROM {{tidy_records}} WHERE commodity_code IS DISTINCT FROM 'TOTAL'
