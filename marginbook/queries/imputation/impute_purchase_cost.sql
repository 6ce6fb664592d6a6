-- uses: project_features, cost_ratio_by_type
WITH compared AS (
    SELECT *, num_departments - (SELECT avg(num_departments) FROM project_features WHERE is_complete) AS extra
    FROM project_features
)
SELECT project_type, source_file, row_no, project_code, num_departments,
       coalesce(cost_ratio, 0.8) AS type_ratio,
       least(greatest(type_ratio * (1 + 0.02 * coalesce(extra, 0)), 0.6), 0.95) AS adjusted_ratio,
       CASE WHEN contract_price > 0 THEN contract_price * adjusted_ratio END AS estimated_cost
FROM compared LEFT JOIN cost_ratio_by_type USING (project_type)
WHERE purchase_cost <= 0
