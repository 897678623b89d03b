SELECT * EXCLUDE (loaded_at) FROM {{tidy_records}} WHERE year = 2016
