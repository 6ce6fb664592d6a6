-- uses: drop_uncoded_projects, cell_numbers, status_by_position
SELECT r.project_type, r.source_file, r.row_no, r.project_code, r.project_name,
       coalesce(price.number, 0) AS contract_price,
       coalesce(cost.number, 0) AS purchase_cost,
       s.color,
       coalesce(s.status, 'Unknown') AS status
FROM drop_uncoded_projects r
LEFT JOIN cell_numbers price ON price.cell = r.contract_price
LEFT JOIN cell_numbers cost ON cost.cell = r.purchase_cost
LEFT JOIN (SELECT 'GS' AS project_type, * FROM status_by_position) s USING (project_type, source_file, row_no)
