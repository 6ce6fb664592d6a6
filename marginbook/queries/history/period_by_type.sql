-- uses: snapshot_period_scan
SELECT project_type, count(*) AS count, sum(profit)::DECIMAL(25, 2) AS total_profit, avg(profit_margin) AS mean_margin
FROM snapshot_period_scan
GROUP BY project_type
