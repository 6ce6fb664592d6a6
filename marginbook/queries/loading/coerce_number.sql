-- uses: cell_numbers
SELECT source_file, row_no, timesheet.hours AS hours_text, coalesce(number, 0) AS hours
FROM timesheet LEFT JOIN cell_numbers ON cell = timesheet.hours
