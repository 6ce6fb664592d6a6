-- uses: department_summary
SELECT * EXCLUDE (snapshot_id, created_at) FROM department_snapshots WHERE report_date = DATE '2024-09-30'
UNION ALL
SELECT DATE '2024-09-30', department,
       round(total_hours::DECIMAL(30, 6), 2)::DECIMAL(10, 2),
       round(total_labor_cost::DECIMAL(30, 6), 2)::DECIMAL(15, 2),
       num_projects, num_tasks,
       round(hourly_rate::DECIMAL(30, 6), 2)::DECIMAL(10, 2)
FROM department_summary
