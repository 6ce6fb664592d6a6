-- uses: register_load
SELECT project_type, source_file, row_no, project_code, contract_price, round_even(contract_price, 0) AS whole_price
FROM register_load
