-- uses: gs_register_scan
SELECT status, source_file, row_no, project_code, project_name,
       row_number() OVER (
           ORDER BY list_position(['Success', 'Negotiation', 'In Progress', 'Fail', 'Unknown'], status),
                    source_file, row_no
       ) AS position
FROM gs_register_scan
