WITH aliases AS (
    SELECT
        lower(regexp_replace(spelling, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS spelling,
        nullif(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS name
    FROM country_aliases
), named AS (
    SELECT country, (SELECT min(name) FROM aliases WHERE spelling = lower(country)) AS usual
    FROM {{tidy_records}}
    WHERE country IS NOT NULL
)
SELECT coalesce(usual, country) AS country, usual IS NOT NULL AS listed, count(*) AS n
FROM named
GROUP BY ALL
