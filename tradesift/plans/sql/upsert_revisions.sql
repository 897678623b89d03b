WITH latest AS (
    SELECT *
    FROM trade_revisions
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC
    ) = 1
)
SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS revision_id
FROM trade_records
WHERE record_id NOT IN (SELECT record_id FROM latest)
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, withdrawn)
FROM latest
WHERE NOT withdrawn
