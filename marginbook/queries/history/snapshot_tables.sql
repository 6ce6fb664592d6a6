SELECT 'project_snapshots' AS table_name, count(*) AS row_count,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM project_snapshots
UNION ALL SELECT 'department_snapshots', count(*), min(report_date), max(report_date) FROM department_snapshots
UNION ALL SELECT 'report_log', count(*), min(report_date), max(report_date) FROM report_log
