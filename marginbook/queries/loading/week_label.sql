-- uses: timesheet_scan
SELECT source_file, row_no, date_text, week FROM timesheet_scan
