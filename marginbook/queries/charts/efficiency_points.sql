-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, total_hours, efficiency_score, profit_margin,
       contract_price / 100000 AS point_size, 2 * max(contract_price / 100000) OVER () / 1600 AS size_scale
FROM project_financials
