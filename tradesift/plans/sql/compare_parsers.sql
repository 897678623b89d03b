WITH cleaner AS (
    SELECT line_id, file_name, year FROM {{cleaner_lines}} WHERE status = 'EMITTED'
), report AS (
    SELECT line_id, file_name, year FROM {{plain_lines}} WHERE n_fields = 10 AND year IS NOT NULL
)
SELECT line_id, file_name, 'cleaner' AS accepted_by, year
FROM cleaner ANTI JOIN report USING (line_id)
UNION ALL
SELECT line_id, file_name, 'report', year
FROM report ANTI JOIN cleaner USING (line_id)
