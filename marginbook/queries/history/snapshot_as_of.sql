SELECT project_code, snapshot_id, report_date, project_name, project_type, status,
       contract_price, total_cost, profit, profit_margin, total_hours,
       min(report_date) OVER (PARTITION BY project_code) AS first_report_date,
       count(*) OVER (PARTITION BY project_code) AS snapshots
FROM project_snapshots
WHERE report_date <= DATE '2024-09-30'
QUALIFY row_number() OVER (PARTITION BY project_code ORDER BY report_date DESC, snapshot_id DESC) = 1
