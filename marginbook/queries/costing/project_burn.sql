-- uses: dated_entries, register_load, labor_budgets
WITH weeks AS (
    SELECT project_code, week_start, sum(hours) AS hours, sum(labor_cost) AS labor_cost
    FROM dated_entries
    WHERE week_start IS NOT NULL AND project_code IN (SELECT project_code FROM register_load)
    GROUP BY ALL
)
SELECT weeks.*,
       sum(hours) OVER so_far AS cumulative_hours,
       sum(labor_cost) OVER so_far AS cumulative_labor_cost,
       budget - sum(labor_cost) OVER so_far AS remaining_profit
FROM weeks LEFT JOIN labor_budgets USING (project_code)
WINDOW so_far AS (PARTITION BY project_code ORDER BY week_start)
