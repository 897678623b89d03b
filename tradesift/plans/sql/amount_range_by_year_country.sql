SELECT year, country, min(amount) AS min_amount, max(amount) AS max_amount
FROM {{plain_lines}}
WHERE n_fields >= 10 AND NOT starts_with(line, 'Country;')
    AND country IS NOT NULL AND year IS NOT NULL AND amount IS NOT NULL
GROUP BY year, country
