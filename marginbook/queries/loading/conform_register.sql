SELECT 'GS' AS project_type, source_file, row_no, project_code, project_name, contract_price, purchase_cost
FROM gs_register
UNION ALL
SELECT 'ISS', source_file, row_no, project_code, project_name, contract_price, purchase_cost
FROM iss_register
