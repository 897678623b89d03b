WITH RECURSIVE unit_values AS (
    SELECT country, year, commodity_code, sum(price) / sum(weight) AS unit_value
    FROM {{export_records}}
    WHERE year BETWEEN 1900 AND 2100 AND weight > 0 AND commodity_code IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT this.country, this.year,
        count(earlier.unit_value) AS n_matched,
        geomean(this.unit_value / earlier.unit_value) AS link
    FROM unit_values AS this
    LEFT JOIN unit_values AS earlier
        ON earlier.country = this.country AND earlier.commodity_code = this.commodity_code
        AND earlier.year = this.year - 1
    GROUP BY ALL
), chained AS (
    SELECT country, year, n_matched, 100::DOUBLE AS price_index FROM links WHERE n_matched = 0
    UNION ALL
    SELECT links.country, links.year, links.n_matched, chained.price_index * links.link
    FROM chained
    JOIN links ON links.country = chained.country AND links.year = chained.year + 1
    WHERE links.n_matched > 0
)
SELECT * FROM chained
