-- uses: closing_snapshot
SELECT * EXCLUDE (snapshot_id, created_at) FROM project_snapshots WHERE report_date = DATE '2024-09-30'
UNION ALL BY NAME
SELECT * FROM closing_snapshot
