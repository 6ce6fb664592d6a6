-- uses: project_places
SELECT best_profit AS position, project_code, project_name, profit, profit_margin, total_hours
FROM project_places
WHERE best_profit <= 10
