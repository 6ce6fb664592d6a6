-- uses: department_summary
SELECT CAST(row_number() OVER (ORDER BY num_projects DESC, department) AS INTEGER) AS position,
       department, CAST(num_projects AS DOUBLE) AS value
FROM department_summary
