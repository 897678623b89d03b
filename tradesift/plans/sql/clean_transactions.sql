SELECT * EXCLUDE (line_id) FROM {{filled_records}}
