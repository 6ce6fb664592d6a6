-- uses: costed_entries, first_project_rows
SELECT department,
       CAST(row_number() OVER by_hours AS INTEGER) AS position,
       project_code, project_name, status, hours, booked.labor_cost,
       CASE WHEN total_hours > 0 THEN 100 * hours / total_hours END AS share_of_project,
       profit
FROM (
    SELECT department, project_code, sum(hours) AS hours, sum(labor_cost) AS labor_cost
    FROM costed_entries
    WHERE department IS NOT NULL
    GROUP BY ALL
) booked JOIN first_project_rows USING (project_code)
WINDOW by_hours AS (PARTITION BY department ORDER BY round(hours, 6) DESC, project_code)
QUALIFY position <= 10
