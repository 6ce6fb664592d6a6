-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, profit,
       CASE sign(profit) WHEN 1 THEN 'profitable' WHEN -1 THEN 'loss_making' ELSE 'break_even' END AS profit_class
FROM project_financials
