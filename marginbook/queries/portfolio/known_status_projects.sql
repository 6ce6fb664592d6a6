-- uses: project_financials
SELECT project_type, source_file, row_no, project_code, status, profit, profit_margin
FROM project_financials
WHERE status <> 'Unknown'
