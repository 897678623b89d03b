SELECT month, count(*) AS n,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    min(wind) AS min_wind, max(wind) AS max_wind,
    min(area) AS min_area, max(area) AS max_area
FROM {{fire_load_table}}
GROUP BY month
