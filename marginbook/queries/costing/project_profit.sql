-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, contract_price, purchase_cost, labor_cost, total_cost, profit
FROM project_financials
