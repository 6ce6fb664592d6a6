-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, contract_price, profit, profit_margin FROM project_financials
