-- uses: status_listing, format_labels, truncate_name, status_totals
SELECT position, status, heading, source_file, row_no, project_code, short_name,
       total_revenue, total_profit, mean_margin, total_hours
FROM status_listing
JOIN truncate_name USING (source_file, row_no, project_code)
JOIN format_labels USING (status)
JOIN status_totals USING (status)
WHERE project_type = 'GS'
