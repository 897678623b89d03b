WITH aliases AS (
    SELECT
        lower(regexp_replace(spelling, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS spelling,
        nullif(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS name
    FROM country_aliases
), lines AS (
    SELECT *, nullif(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS spelt
    FROM {{cleaner_lines}} JOIN {{gate_deliveries}} USING (file_name)
), screened AS (
    SELECT * REPLACE (
            coalesce((SELECT min(name) FROM aliases WHERE spelling = lower(spelt)), spelt) AS country,
            lower(flow) AS flow
        ),
        CASE
            WHEN status IS NULL OR status = 'SKIPPED_HEADER' THEN 'skipped'
            WHEN status <> 'EMITTED' THEN 'rejected'
            WHEN NOT passed THEN 'held'
            WHEN spelt IS NULL OR commodity_code IS NULL OR flow IS NULL THEN 'incomplete'
        END AS early_fate
    FROM lines
), contested AS (
    SELECT *,
        if(early_fate IS NULL, first(line_id) OVER latest, NULL) AS winner_line_id,
        first([price, weight, amount]) OVER latest AS winning_figures
    FROM screened
    WINDOW latest AS (
        PARTITION BY early_fate, country, year, commodity_code, flow
        ORDER BY sent_at DESC, line_id DESC
    )
)
SELECT c.line_id, c.file_name,
    CASE
        WHEN c.early_fate IS NOT NULL THEN c.early_fate
        WHEN c.line_id = c.winner_line_id THEN if(c.commodity_code = 'TOTAL', 'subtotal', 'published')
        WHEN [c.price, c.weight, c.amount] IS NOT DISTINCT FROM c.winning_figures THEN 'repeated'
        ELSE 'superseded'
    END AS fate,
    c.winner_line_id,
    w.country, w.year, w.commodity_code, w.commodity, w.flow, w.price, w.weight, w.unit, w.amount,
    w.category
FROM contested c LEFT JOIN contested w ON w.line_id = c.line_id AND w.line_id = w.winner_line_id
