-- uses: project_workload, costed_entries
SELECT w.* EXCLUDE (registered), last_received_at, action
FROM project_workload w JOIN (
    SELECT project_code, max(received_at) AS last_received_at,
           CASE WHEN max(received_on) < DATE '2024-07-01' THEN 'kept'
                WHEN min(received_on) >= DATE '2024-07-01' THEN 'inserted'
                ELSE 'updated' END AS action
    FROM costed_entries
    GROUP BY project_code
) USING (project_code)
