-- uses: register_load
SELECT project_type, source_file, row_no, project_code,
       if(contract_price > 0, purchase_cost / contract_price, 0) AS cost_ratio
FROM register_load
