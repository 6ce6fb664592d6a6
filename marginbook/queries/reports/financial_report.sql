-- uses: overall_measures, top_by_profit, largest_losses, efficiency_distribution
-- uses: department_summary, departments_by_labor_cost, type_comparison, status_totals
SELECT 'overview' AS section, 1 AS position, measure, 'all' AS item, value FROM overall_measures
UNION ALL
SELECT 'top_profit', position, unnest(['profit', 'profit_margin', 'total_hours']),
       project_code, unnest([profit, profit_margin, total_hours])
FROM top_by_profit
UNION ALL
SELECT 'losses', position, unnest(['profit', 'profit_margin']), project_code, unnest([profit, profit_margin])
FROM largest_losses
WHERE position <= 10
UNION ALL
SELECT 'efficiency', 1, unnest(['mean', 'median', 'std', 'p25', 'p50', 'p75', 'p90']),
       'all', unnest([mean, median, std, p25, p50, p75, p90])
FROM efficiency_distribution
UNION ALL
SELECT 'departments', position,
       unnest(['total_hours', 'total_labor_cost', 'num_projects', 'hours_per_project', 'hourly_rate']),
       department, unnest([total_hours, d.total_labor_cost, num_projects, hours_per_project, hourly_rate])
FROM department_summary d JOIN departments_by_labor_cost USING (department)
UNION ALL
SELECT 'types', CAST(row_number() OVER (ORDER BY project_type) AS INTEGER),
       unnest(['project_count', 'total_revenue', 'total_profit', 'mean_margin', 'mean_efficiency']),
       project_type, unnest([project_count, total_revenue, total_profit, mean_margin, mean_efficiency])
FROM type_comparison
UNION ALL
SELECT 'statuses', CAST(row_number() OVER (ORDER BY status) AS INTEGER),
       unnest(['project_count', 'total_profit', 'mean_profit', 'mean_margin']),
       status, unnest([project_count, total_profit, mean_profit, mean_margin])
FROM status_totals
