-- uses: register_load
SELECT project_type, source_file, row_no, project_code, contract_price, purchase_cost,
       contract_price > 0 AND purchase_cost > 0 AS is_complete
FROM register_load
