-- uses: project_financials
SELECT project_type, count(*) AS project_count, sum(contract_price) AS total_revenue, sum(profit) AS total_profit,
       avg(profit_margin) AS mean_margin, avg(efficiency_score) AS mean_efficiency,
       count(*) OVER () = 2 AND row_number() OVER (ORDER BY sum(profit) DESC, project_type) = 1 AS is_best
FROM project_financials
GROUP BY project_type
