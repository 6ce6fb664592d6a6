-- uses: cell_numbers
SELECT source_file, row_no, date_text, project_text, stage, department, task,
       coalesce(number, 0) AS hours,
       received_at,
       nullif(regexp_extract(project_text, '(GS|ISS)\p{Nd}[-\p{L}\p{N}_]*'), '') AS project_code,
       nullif(regexp_extract(date_text, '\p{Nd}+/\p{Nd}+'), '') AS week
FROM timesheet LEFT JOIN cell_numbers ON cell = timesheet.hours
