-- uses: project_financials
SELECT project_type, pay_change, fsum(labor) AS labor_cost,
       fsum(contract_price) AS total_revenue, fsum(cost) AS total_cost, fsum(contract_price - cost) AS total_profit,
       if(total_revenue > 0, 100 * total_profit / total_revenue, 0) AS weighted_margin,
       count(*) FILTER (contract_price < cost) AS loss_making_count
FROM (
    SELECT project_type, pay_change, contract_price,
           labor_cost * (1 + pay_change / 100) AS labor, purchase_cost + labor AS cost
    FROM (SELECT *, unnest([-20, -10, 0, 10, 20, 50]) AS pay_change FROM project_financials)
)
GROUP BY project_type, pay_change
