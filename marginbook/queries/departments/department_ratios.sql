-- uses: department_summary
SELECT department, total_labor_cost, hours_per_project, hours_per_task FROM department_summary
