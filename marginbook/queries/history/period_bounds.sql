SELECT DISTINCT report_date, CAST(date_trunc('month', report_date) AS DATE) AS period_start,
       strftime(report_date, '%Y-%m-01 to %Y-%m-%d') AS period
FROM project_snapshots
