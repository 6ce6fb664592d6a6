-- uses: project_places
SELECT best_score AS position, project_code, project_name, efficiency_score, profit, total_hours
FROM project_places
WHERE best_score <= 10
