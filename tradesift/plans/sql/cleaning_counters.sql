SELECT status, count(*) AS n FROM {{cleaner_lines}} WHERE line <> '' GROUP BY status
