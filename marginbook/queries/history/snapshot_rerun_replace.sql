-- uses: closing_snapshot
SELECT report_date, count(*) AS row_count, count(DISTINCT project_code) AS project_count,
       coalesce(sum(contract_price), 0)::DECIMAL(25, 2) AS total_revenue,
       coalesce(sum(profit), 0)::DECIMAL(25, 2) AS total_profit
FROM (
    SELECT * FROM project_snapshots WHERE report_date <> DATE '2024-09-30'
    UNION ALL BY NAME
    SELECT * FROM closing_snapshot
)
GROUP BY report_date
