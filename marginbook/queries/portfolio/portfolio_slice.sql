-- uses: project_financials
SELECT slice, project_type, source_file, row_no, project_code, project_name, status,
       contract_price, total_hours, labor_cost, total_cost, profit, profit_margin, efficiency_score
FROM (
    SELECT 'type=ISS' AS slice, * FROM project_financials WHERE project_type = 'ISS'
    UNION ALL
    SELECT 'status=In Progress', * FROM project_financials WHERE status = 'In Progress'
)
