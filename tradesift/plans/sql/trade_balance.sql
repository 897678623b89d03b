SELECT country, year,
    sum(if(lower(flow) = 'export', price, 0)) AS exports,
    sum(if(lower(flow) = 'import', price, 0)) AS imports,
    exports - imports AS balance
FROM {{detail_records}}
WHERE country IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
    AND lower(flow) IN ('export', 'import')
GROUP BY country, year
