-- uses: costed_entries
SELECT source_file, row_no, project_code, department, hours, hourly_rate, rate_is_fallback, labor_cost
FROM costed_entries
