-- uses: timesheet_scan, cell_numbers, conform_register, register_load
SELECT source_file, fault, count(*) AS row_count
FROM (
    SELECT source_file, unnest([
        CASE WHEN project_code IS NULL THEN 'no_code'
             WHEN project_code NOT IN (SELECT project_code FROM register_load) THEN 'unregistered_code' END,
        CASE WHEN hours < 0 THEN 'negative_hours' END,
        CASE WHEN week IS NULL THEN 'no_week' END,
        CASE WHEN department IS NULL THEN 'no_department'
             WHEN department NOT IN (SELECT department FROM salaries) THEN 'unlisted_department' END
    ]) AS fault
    FROM timesheet_scan
    UNION ALL
    SELECT source_file, 'bad_hours' FROM timesheet ANTI JOIN cell_numbers ON cell = hours
    UNION ALL
    SELECT source_file, 'uncoded_project' FROM conform_register WHERE project_code IS NULL
    UNION ALL
    SELECT source_file, unnest([
        CASE WHEN contract_price <= 0 THEN 'missing_price' END,
        CASE WHEN purchase_cost <= 0 THEN 'missing_cost' END,
        CASE WHEN count(*) OVER (PARTITION BY project_code) > 1 THEN 'repeated_code' END,
        CASE WHEN NOT regexp_full_match(project_code, '(GS|ISS)\p{Nd}[-\p{L}\p{N}_]*') THEN 'unreachable_code' END,
        CASE WHEN project_type = 'GS' AND status = 'Unknown' THEN 'unknown_status' END
    ])
    FROM register_load
)
WHERE fault IS NOT NULL
GROUP BY ALL
