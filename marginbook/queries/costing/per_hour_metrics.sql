-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, total_hours, efficiency_score, revenue_per_hour, cost_per_hour
FROM project_financials
