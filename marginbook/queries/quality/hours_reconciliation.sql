-- uses: costed_entries, register_load
WITH bucketed AS (
    SELECT *, CASE WHEN project_code IS NULL THEN 'uncoded'
                   WHEN register_rows IS NULL THEN 'unregistered'
                   WHEN register_rows = 1 THEN 'registered_once'
                   ELSE 'registered_repeatedly' END AS bucket
    FROM costed_entries
    LEFT JOIN (SELECT project_code, count(*) AS register_rows FROM register_load GROUP BY ALL) USING (project_code)
)
SELECT bucket, count(row_no) AS entries,
       coalesce(sum(b.hours), 0) AS hours,
       coalesce(sum(b.labor_cost), 0) AS labor_cost,
       coalesce(sum(b.hours) FILTER (department IS NOT NULL), 0) AS department_hours,
       coalesce(sum(b.labor_cost) FILTER (department IS NOT NULL), 0) AS department_labor_cost,
       coalesce(sum(b.hours * register_rows), 0) AS project_hours,
       coalesce(sum(b.labor_cost * register_rows), 0) AS project_labor_cost
FROM (VALUES ('uncoded'), ('unregistered'), ('registered_once'), ('registered_repeatedly')) buckets(bucket)
LEFT JOIN bucketed b USING (bucket)
GROUP BY bucket
