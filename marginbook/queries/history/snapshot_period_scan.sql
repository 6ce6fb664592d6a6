SELECT * FROM project_snapshots WHERE report_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
