-- uses: snapshot_period_scan
SELECT count(DISTINCT project_code) AS total_projects,
       coalesce(sum(contract_price), 0)::DECIMAL(25, 2) AS total_revenue,
       coalesce(sum(total_cost), 0)::DECIMAL(25, 2) AS total_cost,
       coalesce(sum(profit), 0)::DECIMAL(25, 2) AS total_profit,
       coalesce(sum(total_hours), 0)::DECIMAL(25, 2) AS total_hours,
       coalesce(avg(profit_margin), 0) AS mean_margin
FROM snapshot_period_scan
