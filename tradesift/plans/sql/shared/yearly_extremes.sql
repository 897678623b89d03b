-- The cheapest and the dearest line of the home country in each year.
SELECT year, extreme, line, price
FROM (SELECT *, unnest(['min', 'max']) AS extreme FROM {{home_prices}})
QUALIFY row_number() OVER (
    PARTITION BY year, extreme ORDER BY if(extreme = 'min', price, -price), line
) = 1
