-- uses: costed_entries, first_project_rows
SELECT *, 100 * labor_cost / nullif(sum(labor_cost) OVER (PARTITION BY project_type), 0) AS cost_share
FROM (
    SELECT coalesce(project_type, 'Unassigned') AS project_type, stage,
           count(DISTINCT project_code) AS projects, fsum(hours) AS total_hours, fsum(e.labor_cost) AS labor_cost
    FROM costed_entries e LEFT JOIN first_project_rows USING (project_code)
    GROUP BY ALL
)
