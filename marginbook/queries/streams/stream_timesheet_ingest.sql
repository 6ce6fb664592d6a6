-- uses: costed_entries
SELECT DISTINCT source_file, row_no, project_code, week, department, hours, labor_cost, received_at FROM costed_entries
