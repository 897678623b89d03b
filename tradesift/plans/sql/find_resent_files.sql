WITH content AS (
    SELECT file_name, line, count(*) OVER (PARTITION BY file_name) AS n_distinct
    FROM (SELECT DISTINCT file_name, line FROM trade_lines WHERE line <> '')
)
SELECT this.file_name, other.file_name AS other_file, this.n_distinct, count(*) AS n_shared
FROM content AS this
JOIN content AS other ON this.line = other.line AND this.file_name <> other.file_name
GROUP BY this.file_name, other.file_name, this.n_distinct
HAVING 100 * count(*) >= 90 * this.n_distinct
