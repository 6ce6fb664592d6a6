-- uses: costed_entries, labor_budgets
SELECT project_code, budget, received_on AS overrun_date, so_far AS cost_at_overrun, final_labor_cost
FROM (
    SELECT DISTINCT project_code, received_on,
           sum(labor_cost) OVER (PARTITION BY project_code ORDER BY received_on) AS so_far,
           sum(labor_cost) OVER (PARTITION BY project_code) AS final_labor_cost
    FROM costed_entries
) JOIN labor_budgets USING (project_code)
WHERE budget > 0 AND round(so_far, 6) > round(budget, 6)
QUALIFY row_number() OVER (PARTITION BY project_code ORDER BY received_on) = 1
