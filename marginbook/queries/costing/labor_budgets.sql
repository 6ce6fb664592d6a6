-- What the price of each code's first complete row leaves after purchases.
-- uses: register_load
SELECT project_code, contract_price - purchase_cost AS budget
FROM register_load
WHERE contract_price > 0 AND purchase_cost > 0
QUALIFY row_number() OVER (PARTITION BY project_code ORDER BY project_type, source_file, row_no) = 1
