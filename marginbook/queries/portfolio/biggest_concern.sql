-- uses: project_places
SELECT project_code, project_name, profit AS loss, profit_margin AS margin FROM project_places WHERE worst_profit = 1
