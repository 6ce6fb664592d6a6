-- Each row counts from the phase that stores it until the one that replaces it.
-- uses: closing_snapshot, department_summary
WITH loaded(table_name, report_date, subject, hours, cost) AS (
    SELECT 'project_snapshots', report_date, project_code, total_hours, labor_cost FROM project_snapshots
    UNION ALL
    SELECT 'department_snapshots', report_date, department, total_hours, total_labor_cost FROM department_snapshots
    UNION ALL
    SELECT 'report_log', report_date, report_type, NULL, NULL FROM report_log
), run(table_name, subject, hours, cost) AS (
    SELECT 'project_snapshots', project_code, total_hours, labor_cost FROM closing_snapshot
    UNION ALL
    SELECT 'department_snapshots', department, round(COLUMNS('total_hours|total_labor_cost')::DECIMAL(30, 6), 2)
    FROM department_summary
    UNION ALL
    SELECT 'report_log', 'daily_summary', NULL, NULL
), stored AS (
    SELECT *, unnest(if(report_date = DATE '2024-09-30' AND table_name <> 'report_log', [1, 2], [1, 2, 3])) AS phase
    FROM loaded
    UNION ALL BY NAME
    SELECT *, DATE '2024-10-31' AS report_date, unnest([2, 3]) AS phase FROM run
    UNION ALL BY NAME
    SELECT *, DATE '2024-09-30' AS report_date, 3 AS phase FROM run
)
SELECT phase, table_name, report_date, count(*) AS row_count, count(DISTINCT subject) AS subjects,
       if(table_name = 'report_log', NULL, coalesce(sum(hours), 0))::DECIMAL(25, 2) AS total_hours,
       if(table_name = 'report_log', NULL, coalesce(sum(cost), 0))::DECIMAL(25, 2) AS labor_cost
FROM stored
GROUP BY phase, table_name, report_date
