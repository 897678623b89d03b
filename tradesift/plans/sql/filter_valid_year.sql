SELECT * EXCLUDE (loaded_at) FROM {{tidy_records}} WHERE year BETWEEN 1900 AND 2100
