-- uses: department_summary
SELECT CAST(row_number() OVER (ORDER BY round(total_hours, 6) DESC, department) AS INTEGER) AS position,
       department, total_hours AS value
FROM department_summary
