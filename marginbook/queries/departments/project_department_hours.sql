-- The hours of every code and department that share an entry.
-- uses: timesheet_scan
SELECT project_code, department, sum(hours) AS hours
FROM timesheet_scan
WHERE project_code IS NOT NULL AND department IS NOT NULL
GROUP BY ALL
