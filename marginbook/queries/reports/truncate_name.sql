-- uses: register_load
SELECT project_type, source_file, row_no, project_code,
       if(length(project_name) > 50, left(project_name, 50) || '...', project_name) AS short_name
FROM register_load
