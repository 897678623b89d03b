SELECT * FROM {{amount_range_by_year_country}}
