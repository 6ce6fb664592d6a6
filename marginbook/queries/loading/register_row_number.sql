SELECT source_file, row_no, project_code, row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS position
FROM gs_register
