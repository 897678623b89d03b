WITH RECURSIVE described AS (
    SELECT DISTINCT commodity_code, lower(commodity) AS commodity
    FROM {{tidy_records}}
    WHERE commodity_code <> 'TOTAL'
), links AS (
    SELECT DISTINCT this.commodity_code, other.commodity_code AS neighbour
    FROM described AS this JOIN described AS other USING (commodity)
), reach AS (
    SELECT commodity_code, commodity_code AS member FROM described
    UNION
    SELECT reach.commodity_code, links.neighbour
    FROM reach JOIN links ON links.commodity_code = reach.member
)
SELECT commodity_code, min(member) AS family_code, count(*) AS n_codes
FROM reach
GROUP BY commodity_code
