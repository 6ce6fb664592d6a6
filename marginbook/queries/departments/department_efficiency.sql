-- uses: timesheet_scan, first_project_rows
SELECT *, CAST(row_number() OVER (ORDER BY round(mean_efficiency, 6) DESC, department) AS INTEGER) AS position
FROM (
    SELECT department, count(efficiency_score) AS projects, coalesce(avg(efficiency_score), 0) AS mean_efficiency
    FROM (SELECT DISTINCT department, project_code FROM timesheet_scan WHERE department IS NOT NULL)
    LEFT JOIN first_project_rows USING (project_code)
    GROUP BY department
)
