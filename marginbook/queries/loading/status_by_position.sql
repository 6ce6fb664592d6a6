SELECT source_file, row_no, project_code,
       coalesce(color, 'Unknown') AS color,
       CASE color
           WHEN 'Green' THEN 'Success'
           WHEN 'Dark Green' THEN 'Negotiation'
           WHEN 'White' THEN 'In Progress'
           WHEN 'Yellow' THEN 'Fail'
           ELSE 'Unknown'
       END AS status
FROM gs_register LEFT JOIN row_colors USING (source_file, row_no)
