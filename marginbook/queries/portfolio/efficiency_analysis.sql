-- uses: top_projects, bottom_projects, group_statistics, efficiency_distribution
SELECT section, position, unnest(['efficiency_score', 'profit', 'total_hours']) AS measure,
       project_code AS item, project_name AS name, unnest([efficiency_score, profit, total_hours]) AS value
FROM (SELECT 'top' AS section, * FROM top_projects UNION ALL SELECT 'bottom', * FROM bottom_projects)
UNION ALL
SELECT if(dimension = 'status', 'by_status', 'by_type'), position, unnest(['mean', 'std', 'min', 'max', 'count']),
       item, NULL, unnest([mean, std, min, max, count])
FROM group_statistics
WHERE metric = 'efficiency_score'
UNION ALL
SELECT 'distribution', 1, unnest(['mean', 'median', 'std', 'p25', 'p50', 'p75', 'p90']),
       'all', NULL, unnest([mean, median, std, p25, p50, p75, p90])
FROM efficiency_distribution
