-- uses: timesheet_scan
SELECT week, sum(hours) AS total_hours, count(DISTINCT project_code) AS active_projects,
       CAST(row_number() OVER (ORDER BY week) AS INTEGER) AS position
FROM timesheet_scan
WHERE week IS NOT NULL
GROUP BY week
