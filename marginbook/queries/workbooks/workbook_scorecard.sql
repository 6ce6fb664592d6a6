-- uses: costed_entries, register_load, conform_register
WITH files AS (
    SELECT source_file FROM timesheet UNION SELECT source_file FROM conform_register
), effort AS (
    SELECT source_file, count(*) AS entries, fsum(hours) AS hours FROM costed_entries GROUP BY source_file
), booked AS (
    SELECT source_file, project_code, fsum(hours) AS own_hours, fsum(hours * annual_salary) / 2080 AS labor_cost
    FROM costed_entries GROUP BY source_file, project_code
), projects AS (
    SELECT *, contract_price - (purchase_cost + coalesce(labor_cost, 0)) AS profit
    FROM register_load LEFT JOIN booked USING (source_file, project_code)
), cards AS (
    SELECT source_file,
           coalesce(max(entries), 0) AS entries,
           coalesce(max(hours), 0) AS booked_hours,
           count(project_code) AS project_count,
           count(*) FILTER (profit < 0) AS loss_count,
           coalesce(fsum(own_hours), 0) AS project_hours,
           coalesce(fsum(contract_price), 0) AS total_revenue,
           coalesce(fsum(profit), 0) AS total_profit,
           if(total_revenue > 0, 100 * total_profit / total_revenue, 0) AS weighted_margin,
           coalesce(100 * avg(if(status = 'Success', 1, 0)) FILTER (status <> 'Unknown'), 0) AS success_rate,
           first(project_code ORDER BY profit DESC, project_type, row_no) AS top_code
    FROM files LEFT JOIN effort USING (source_file) LEFT JOIN projects USING (source_file)
    GROUP BY source_file
)
SELECT *, row_number() OVER (ORDER BY round(total_profit, 4) DESC, source_file) AS profit_rank FROM cards
