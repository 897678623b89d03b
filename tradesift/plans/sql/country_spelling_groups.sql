-- Characters are compared one by one, since levenshtein() counts bytes.
WITH RECURSIVE spellings AS (
    SELECT lower(country) AS spelling, count(*) AS n
    FROM {{tidy_records}}
    WHERE country IS NOT NULL
    GROUP BY ALL
), shortened AS (
    SELECT spelling, place, left(spelling, place - 1) || substr(spelling, place + 1) AS rest
    FROM (SELECT spelling, unnest(range(1, length(spelling) + 1)) AS place FROM spellings)
), deletions AS (
    SELECT spelling, rest FROM shortened WHERE rest IN (SELECT spelling FROM spellings)
), links AS (
    SELECT this.spelling, other.spelling AS neighbour
    FROM shortened AS this JOIN shortened AS other USING (place, rest)
    UNION SELECT spelling, rest FROM deletions
    UNION SELECT rest, spelling FROM deletions
), reach AS (
    SELECT spelling, spelling AS member FROM spellings
    UNION
    SELECT reach.spelling, links.neighbour FROM reach JOIN links ON links.spelling = reach.member
)
SELECT this.spelling, this.n,
    first(other.spelling ORDER BY other.n DESC, other.spelling) AS usual_spelling,
    sum(other.n)::BIGINT AS group_n
FROM spellings AS this
JOIN reach ON reach.spelling = this.spelling
JOIN spellings AS other ON other.spelling = reach.member
GROUP BY this.spelling, this.n
