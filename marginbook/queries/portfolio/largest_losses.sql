-- uses: project_places
SELECT worst_profit AS position, project_code, project_name, profit, profit_margin, status
FROM project_places
WHERE worst_profit <= 20 AND profit < 0
