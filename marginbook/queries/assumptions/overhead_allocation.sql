-- uses: costed_entries, project_financials
WITH booked AS (
    SELECT project_code, department, fsum(hours) AS hours, fsum(labor_cost) AS cost,
           coalesce(project_code IN (SELECT project_code FROM project_financials), false) AS registered
    FROM costed_entries GROUP BY project_code, department
), bearers AS (
    SELECT *, hours / sum(hours) OVER (PARTITION BY department) AS of_department, hours / sum(hours) OVER () AS of_firm
    FROM booked WHERE registered AND round(hours, 6) > 0
), pools AS (
    SELECT department, fsum(cost) AS cost,
           EXISTS (SELECT 1 FROM bearers b WHERE b.department IS NOT DISTINCT FROM booked.department) AS is_own
    FROM booked WHERE NOT registered GROUP BY department
), borne AS (
    SELECT project_code,
           fsum(of_department * coalesce(p.cost, 0)
                + of_firm * (SELECT coalesce(fsum(cost), 0) FROM pools WHERE NOT is_own)) AS overhead
    FROM bearers b LEFT JOIN pools p ON b.department IS NOT DISTINCT FROM p.department
    GROUP BY project_code
)
SELECT project_type, source_file, row_no, project_code, labor_cost, profit,
       coalesce(overhead, 0) AS overhead_cost, profit - overhead_cost AS loaded_profit
FROM project_financials LEFT JOIN borne USING (project_code)
