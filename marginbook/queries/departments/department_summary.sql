-- uses: costed_entries
SELECT department,
       round(fsum(hours), 9) AS total_hours,
       count(DISTINCT project_code) AS num_projects,
       count(task) AS num_tasks,
       annual_salary,
       hourly_rate,
       total_hours * hourly_rate AS total_labor_cost,
       total_hours / nullif(num_projects, 0) AS hours_per_project,
       total_hours / nullif(num_tasks, 0) AS hours_per_task
FROM costed_entries
WHERE department IS NOT NULL
GROUP BY department, annual_salary, hourly_rate
