SELECT country, flow, count(*) AS n,
    exp(regr_slope(ln(price), year)) AS yearly_growth,
    exp(avg(ln(price)) + regr_slope(ln(price), year) * (2017 - avg(year))) AS forecast_price
FROM {{price_series}}
WHERE price > 0
GROUP BY country, flow
HAVING count(DISTINCT year) >= 3
