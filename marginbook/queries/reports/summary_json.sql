-- uses: register_load
SELECT project_type, source_file, row_no,
       CAST(to_json(struct_pack(project_code, project_name, status)) AS VARCHAR) AS summary
FROM register_load
