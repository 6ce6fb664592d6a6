-- uses: department_productivity
SELECT CAST(row_number() OVER (ORDER BY round(cost_per_hour, 6) NULLS LAST, department) AS INTEGER) AS position,
       department, cost_per_hour AS value
FROM department_productivity
