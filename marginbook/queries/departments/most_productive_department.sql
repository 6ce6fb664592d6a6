-- uses: department_productivity
SELECT coalesce(first(department ORDER BY projects_per_1000_hours DESC, department), 'Unknown') AS department
FROM department_productivity
WHERE total_hours <> 0
