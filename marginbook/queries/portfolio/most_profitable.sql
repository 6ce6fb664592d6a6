-- uses: project_places
SELECT best_profit AS position, project_code, project_name, profit, profit_margin, status
FROM project_places
WHERE best_profit <= 20 AND profit > 0
