SELECT * FROM {{filled_records}}
