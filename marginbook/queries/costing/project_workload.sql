-- uses: costed_entries, register_load
SELECT project_code,
       count(*) AS entries,
       round(fsum(hours), 9) AS total_hours,
       fsum(hours * annual_salary) / 2080 AS labor_cost,
       count(DISTINCT department) AS num_departments,
       count(task) AS num_tasks,
       project_code IN (SELECT project_code FROM register_load) AS registered
FROM costed_entries
WHERE project_code IS NOT NULL
GROUP BY project_code
