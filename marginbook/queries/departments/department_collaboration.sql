-- uses: project_department_hours
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY department) AS projects FROM project_department_hours)
SELECT a.department AS department_a, b.department AS department_b,
       count(*) AS shared_projects,
       count(*) / (max(a.projects) + max(b.projects) - count(*)) AS overlap,
       sum(a.hours) AS hours_a, sum(b.hours) AS hours_b
FROM sized a JOIN sized b ON a.project_code = b.project_code AND a.department < b.department
GROUP BY a.department, b.department
