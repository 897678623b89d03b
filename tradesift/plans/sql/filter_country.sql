SELECT * EXCLUDE (loaded_at) FROM {{tidy_records}} WHERE lower(country) IN ('brazil', 'brasil')
