SELECT sent_at::DATE AS sent_day, status, count(*) AS n
FROM {{cleaner_lines}}
WHERE line <> ''
GROUP BY ALL
