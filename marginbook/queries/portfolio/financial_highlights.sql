-- uses: project_financials, department_summary
SELECT total_work_hours, average_project_size, total_labor_cost,
       if(total_cost > 0, 100 * total_labor_cost / total_cost, 0) AS labor_cost_percentage
FROM (
    SELECT coalesce(sum(total_hours), 0) AS total_work_hours,
           avg(contract_price) AS average_project_size,
           sum(total_cost) AS total_cost,
           (SELECT coalesce(sum(total_labor_cost), 0) FROM department_summary) AS total_labor_cost
    FROM project_financials
)
