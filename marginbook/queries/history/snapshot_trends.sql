WITH kept AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start,
           coalesce(project_type, 'Unknown') AS project_type, contract_price, profit
    FROM project_snapshots
    QUALIFY row_number() OVER (PARTITION BY month_start, project_code ORDER BY report_date DESC, snapshot_id DESC) = 1
), months AS (
    SELECT month_start, project_type, count(*) AS projects, count(*) FILTER (profit < 0) AS loss_count,
           coalesce(sum(contract_price), 0)::DECIMAL(25, 2) AS total_revenue,
           coalesce(sum(profit), 0)::DECIMAL(25, 2) AS total_profit
    FROM kept
    GROUP BY ALL
)
SELECT m.*, if(m.total_revenue > 0, 100 * m.total_profit / m.total_revenue, 0) AS weighted_margin,
       (m.total_profit - earlier.total_profit)::DECIMAL(25, 2) AS profit_change
FROM months m LEFT JOIN months earlier
    ON earlier.project_type = m.project_type AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
