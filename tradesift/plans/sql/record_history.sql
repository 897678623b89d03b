WITH versions AS (
    SELECT *, false AS withdrawn FROM trade_records
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trade_revisions WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT DISTINCT revision_id, record_id, revised_at, withdrawn FROM trade_revisions WHERE withdrawn
)
SELECT record_id, (row_number() OVER in_order)::INT AS version, revision_id, withdrawn,
    revised_at AS valid_from, lead(revised_at) OVER in_order AS valid_to,
    country, year, commodity_code, commodity, flow, price, weight, unit, amount, category
FROM versions
WINDOW in_order AS (PARTITION BY record_id ORDER BY revised_at NULLS FIRST, revision_id)
