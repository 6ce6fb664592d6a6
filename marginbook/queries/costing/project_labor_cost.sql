-- uses: project_workload
SELECT project_code, labor_cost FROM project_workload
