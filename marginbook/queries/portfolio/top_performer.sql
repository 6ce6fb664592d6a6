-- uses: project_places
SELECT project_code, project_name, profit, profit_margin AS margin FROM project_places WHERE best_profit = 1
