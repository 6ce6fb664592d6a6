SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, 'loss_making_projects' AS alert,
       'high' AS severity, count(*) AS row_count, -sum(profit)::DECIMAL(25, 2) AS total_loss
FROM project_snapshots
WHERE profit < 0
GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('month', report_date) AS DATE), 'low_efficiency', 'medium', count(*), NULL
FROM project_snapshots
WHERE efficiency_score < 100 AND total_hours > 0
GROUP BY 1
