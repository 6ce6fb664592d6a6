-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, total_cost, contract_price, profit_margin,
       greatest(max(total_cost) OVER (), max(contract_price) OVER ()) AS break_even_end
FROM project_financials
