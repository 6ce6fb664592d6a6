-- uses: department_productivity
SELECT department, total_hours, hours_share FROM department_productivity
