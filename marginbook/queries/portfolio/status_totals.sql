-- uses: project_financials
SELECT status, count(*) AS project_count, sum(contract_price) AS total_revenue, sum(profit) AS total_profit,
       sum(total_hours) AS total_hours, avg(profit) AS mean_profit, avg(profit_margin) AS mean_margin
FROM project_financials
WHERE project_type = 'GS'
GROUP BY status
