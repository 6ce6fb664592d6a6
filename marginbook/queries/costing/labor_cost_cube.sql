-- uses: costed_entries, first_project_rows
SELECT CAST(grouping(project_type, status, department) AS INTEGER) AS level, project_type, status, department,
       count(*) AS entries, sum(hours) AS total_hours, sum(labor_cost) AS labor_cost,
       count(DISTINCT project_code) AS projects
FROM (
    SELECT coalesce(project_type, 'Unassigned') AS project_type, coalesce(status, 'Unassigned') AS status,
           department, project_code, hours, e.labor_cost
    FROM costed_entries e LEFT JOIN first_project_rows USING (project_code)
)
GROUP BY CUBE (project_type, status, department)
HAVING count(*) > 0
