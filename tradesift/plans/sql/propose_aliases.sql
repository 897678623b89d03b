WITH aliases AS (
    SELECT
        lower(regexp_replace(spelling, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS spelling,
        min(nullif(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS name
    FROM country_aliases
    GROUP BY 1
), spellings AS (
    SELECT * FROM {{country_spelling_groups}} LEFT JOIN aliases USING (spelling)
)
SELECT unlisted.spelling,
    first(listed.name ORDER BY listed.n DESC, listed.name) AS country,
    unlisted.n,
    count(DISTINCT listed.name) > 1 AS ambiguous
FROM spellings AS unlisted
JOIN spellings AS listed USING (usual_spelling)
WHERE unlisted.name IS NULL AND listed.name IS NOT NULL
GROUP BY unlisted.spelling, unlisted.n
