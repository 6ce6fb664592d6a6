-- uses: costed_entries, register_load
WITH dated_projects AS (
    SELECT *, last_day(DATE '2023-10-01' + to_months(CAST(unnest(range(12)) AS INTEGER))) AS report_date
    FROM register_load
), known AS (
    SELECT report_date, project_code, fsum(hours) AS hours, fsum(hours * annual_salary) / 2080 AS labor
    FROM (SELECT DISTINCT report_date, project_code FROM dated_projects) JOIN costed_entries USING (project_code)
    WHERE received_on <= report_date
    GROUP BY ALL
), stored_rows AS (
    SELECT report_date, project_type,
           round(coalesce(hours, 0)::DECIMAL(30, 6), 2) AS hours,
           round(coalesce(known.labor, 0)::DECIMAL(30, 6), 2) AS labor,
           round((contract_price - (purchase_cost + coalesce(known.labor, 0)))::DECIMAL(30, 6), 2) AS profit
    FROM dated_projects LEFT JOIN known USING (report_date, project_code)
)
SELECT report_date, project_type, count(*) AS row_count,
       count(*) FILTER (hours > 0) AS active_count, count(*) FILTER (profit < 0) AS loss_count,
       sum(hours)::DECIMAL(25, 2) AS total_hours, sum(labor)::DECIMAL(25, 2) AS labor_cost,
       sum(profit)::DECIMAL(25, 2) AS total_profit
FROM stored_rows
GROUP BY ALL
