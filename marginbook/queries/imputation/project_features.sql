-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, contract_price, purchase_cost,
       total_hours, num_departments, num_tasks,
       if(project_type = 'GS', 1, 0) AS is_gs,
       contract_price > 0 AND purchase_cost > 0 AS is_complete
FROM project_financials
