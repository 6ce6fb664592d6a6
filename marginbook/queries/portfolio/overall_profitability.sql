-- uses: project_financials
SELECT count(*) AS project_count,
       coalesce(sum(contract_price), 0) AS total_revenue,
       coalesce(sum(total_cost), 0) AS total_cost,
       coalesce(sum(profit), 0) AS total_profit,
       if(total_revenue > 0, 100 * total_profit / total_revenue, 0) AS weighted_margin,
       count(*) FILTER (profit > 0) AS profitable_count,
       count(*) FILTER (profit < 0) AS loss_making_count,
       count(*) FILTER (profit = 0) AS break_even_count
FROM project_financials
