-- uses: timesheet_scan
SELECT * EXCLUDE (received_at) FROM timesheet_scan
