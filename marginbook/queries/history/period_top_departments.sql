SELECT *, CAST(row_number() OVER (ORDER BY total_hours DESC NULLS LAST, department) AS INTEGER) AS position
FROM (
    SELECT department, sum(total_hours)::DECIMAL(25, 2) AS total_hours,
           sum(total_labor_cost)::DECIMAL(25, 2) AS total_labor_cost, avg(num_projects) AS mean_projects
    FROM department_snapshots
    WHERE report_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
    GROUP BY department
)
QUALIFY position <= 10
