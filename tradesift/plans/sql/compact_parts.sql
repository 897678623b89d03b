SELECT * FROM {{write_clean}}
