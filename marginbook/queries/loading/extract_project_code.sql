-- uses: timesheet_scan
SELECT source_file, row_no, project_text, project_code FROM timesheet_scan
