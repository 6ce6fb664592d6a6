-- uses: project_financials
SELECT project_code, count(*) AS register_rows, count(DISTINCT source_file) AS files,
       count(*) FILTER (contract_price <= 0 OR purchase_cost <= 0) AS incomplete_rows,
       min(contract_price) FILTER (contract_price > 0) AS min_price,
       max(contract_price) FILTER (contract_price > 0) AS max_price,
       count(DISTINCT contract_price) FILTER (contract_price > 0) > 1
           OR count(DISTINCT purchase_cost) FILTER (purchase_cost > 0) > 1 AS amounts_conflict,
       max(total_hours) * (count(*) - 1) AS extra_hours,
       max(labor_cost) * (count(*) - 1) AS extra_labor_cost
FROM project_financials
GROUP BY project_code
HAVING count(*) > 1
