-- uses: department_productivity
SELECT cost_rank AS position, department, total_labor_cost FROM department_productivity
