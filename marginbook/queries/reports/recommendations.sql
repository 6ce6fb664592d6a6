-- uses: overall_profitability, efficiency_distribution, failure_rate, department_summary
-- uses: overloaded_departments, labor_cost_share, best_project_type
SELECT 'loss_making' AS rule, 'project_management' AS area,
       CAST(loss_making_count AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS subject
FROM overall_profitability WHERE loss_making_count > 0
UNION ALL
SELECT 'efficiency_variance', 'project_management', NULL, NULL FROM efficiency_distribution WHERE std > 100
UNION ALL
SELECT 'failure_rate', 'project_management', f.failure_rate, NULL FROM failure_rate f WHERE f.failure_rate > 10
UNION ALL
(SELECT 'costliest_department', 'resources', NULL, department
 FROM department_summary ORDER BY total_labor_cost DESC, department LIMIT 1)
UNION ALL
SELECT 'overloaded', 'resources', count(*), NULL FROM overloaded_departments HAVING count(*) > 0
UNION ALL
SELECT 'low_margin', 'finance', weighted_margin, NULL FROM overall_profitability WHERE weighted_margin < 15
UNION ALL
SELECT 'labor_share', 'finance', labor_cost_percentage, NULL FROM labor_cost_share WHERE labor_cost_percentage > 40
UNION ALL
SELECT 'replicate_top', 'strategy', NULL, NULL FROM overall_profitability WHERE project_count > 0
UNION ALL
SELECT 'best_type', 'strategy', NULL, project_type FROM best_project_type
