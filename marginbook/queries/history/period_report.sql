-- uses: period_summary, period_by_type, period_by_status, period_top_departments, loss_alert, low_efficiency_alert
SELECT 'summary' AS section, 1 AS position, measure, 'all' AS item, CAST(NULL AS VARCHAR) AS severity, value
FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM period_summary) ON COLUMNS(*) INTO NAME measure VALUE value)
UNION ALL
SELECT 'types', CAST(row_number() OVER (ORDER BY project_type NULLS FIRST) AS INTEGER),
       unnest(['count', 'total_profit', 'mean_margin']), project_type, NULL, unnest([count, total_profit, mean_margin])
FROM period_by_type
UNION ALL
SELECT 'statuses', CAST(row_number() OVER (ORDER BY status) AS INTEGER),
       unnest(['count', 'mean_margin']), status, NULL, unnest([count, mean_margin])
FROM period_by_status
UNION ALL
SELECT 'departments', position, unnest(['total_hours', 'total_labor_cost', 'mean_projects']),
       department, NULL, unnest([total_hours, total_labor_cost, mean_projects])
FROM period_top_departments
UNION ALL
SELECT 'alerts', 1, unnest(['count', 'total_loss']), alert, severity, unnest([row_count, total_loss]) FROM loss_alert
UNION ALL
SELECT 'alerts', 2, 'count', alert, severity, row_count FROM low_efficiency_alert
