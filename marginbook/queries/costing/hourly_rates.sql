-- uses: timesheet_scan
SELECT department, annual_salary, annual_salary / 2080 AS hourly_rate,
       count(row_no) AS entries, coalesce(sum(hours), 0) AS hours
FROM salaries LEFT JOIN timesheet_scan USING (department)
GROUP BY department, annual_salary
