-- uses: project_department_hours
SELECT * FROM project_department_hours WHERE round(hours, 6) <> 0
