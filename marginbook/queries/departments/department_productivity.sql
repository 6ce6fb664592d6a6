-- uses: department_summary
SELECT department, total_hours, total_labor_cost, hours_per_project,
       100 * total_hours / nullif(sum(total_hours) OVER (), 0) AS hours_share,
       1000 * num_projects / nullif(total_hours, 0) AS projects_per_1000_hours,
       total_labor_cost / nullif(num_projects, 0) AS cost_per_project,
       total_labor_cost / nullif(total_hours, 0) AS cost_per_hour,
       CAST(row_number() OVER (ORDER BY round(total_labor_cost, 6) DESC, department) AS INTEGER) AS cost_rank
FROM department_summary
