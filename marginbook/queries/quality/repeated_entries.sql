-- uses: timesheet_scan
SELECT DISTINCT g.source_file, first_row_no, project_code, copies, positions, hours * (copies - 1) AS extra_hours
FROM (
    SELECT source_file, min(row_no) AS first_row_no, count(*) AS copies, count(DISTINCT row_no) AS positions
    FROM timesheet
    GROUP BY source_file, date_text, project_text, stage, department, task, hours
    HAVING count(*) > 1
) g JOIN timesheet_scan e ON e.source_file = g.source_file AND e.row_no = g.first_row_no
