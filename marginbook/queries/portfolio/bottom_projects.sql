-- uses: project_places
SELECT worst_score AS position, project_code, project_name, efficiency_score, profit, total_hours
FROM project_places
WHERE worst_score <= 10
