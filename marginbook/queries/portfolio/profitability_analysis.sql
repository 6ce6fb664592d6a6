-- uses: overall_measures, most_profitable, largest_losses, group_statistics
SELECT section, position, unnest(['profit', 'profit_margin']) AS measure,
       project_code AS item, project_name AS name, status, unnest([profit, profit_margin]) AS value
FROM (SELECT 'profitable' AS section, * FROM most_profitable UNION ALL SELECT 'loss_making', * FROM largest_losses)
UNION ALL
SELECT 'overall', 1, measure, 'all', NULL, NULL, value FROM overall_measures WHERE measure <> 'project_count'
UNION ALL
SELECT if(dimension = 'status', 'margin_by_status', 'profit_by_type'), position,
       unnest(['mean', 'std', 'min', 'max', 'count']), item, NULL, NULL, unnest([mean, std, min, max, count])
FROM group_statistics
WHERE metric = if(dimension = 'status', 'profit_margin', 'profit')
