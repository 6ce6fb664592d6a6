-- uses: rank_by_hours, rank_by_projects, rank_by_hourly_cost
SELECT 'hours' AS ranking, * FROM rank_by_hours
UNION ALL SELECT 'projects', * FROM rank_by_projects
UNION ALL SELECT 'hourly_cost', * FROM rank_by_hourly_cost
