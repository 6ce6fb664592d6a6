-- uses: timesheet_scan
SELECT week, count(*) AS entries, sum(hours) AS total_hours, count(DISTINCT project_code) AS active_projects
FROM timesheet_scan
WHERE week IS NOT NULL
GROUP BY week
