WITH months AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, department,
           sum(total_hours)::DECIMAL(25, 2) AS total_hours,
           sum(total_labor_cost)::DECIMAL(25, 2) AS total_labor_cost,
           avg(num_projects) AS mean_projects
    FROM department_snapshots
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER by_hours AS INTEGER) AS position
    FROM months
    WINDOW by_hours AS (PARTITION BY month_start ORDER BY total_hours DESC NULLS LAST, department)
)
SELECT m.*, earlier.position AS previous_position
FROM ranked m LEFT JOIN ranked earlier
    ON earlier.department = m.department AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
