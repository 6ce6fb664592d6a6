-- uses: project_financials, timesheet_scan
SELECT project_type, source_file, row_no, project_code, total_hours, labor_cost, profit, profit_margin,
       efficiency_score, last_received_at
FROM project_financials LEFT JOIN (
    SELECT project_code, max(received_at) AS last_received_at FROM timesheet_scan GROUP BY project_code
) USING (project_code)
