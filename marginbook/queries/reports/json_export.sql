-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, project_name, status,
       contract_price, total_hours, total_cost, profit, profit_margin, efficiency_score
FROM project_financials
