-- uses: department_summary
SELECT department, num_projects, avg(num_projects) OVER () AS mean_projects
FROM department_summary
QUALIFY num_projects > 1.5 * mean_projects
