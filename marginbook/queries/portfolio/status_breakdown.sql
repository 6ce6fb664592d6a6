-- uses: status_totals, status_shares, margin_by_status
SELECT status_totals.*, project_share, revenue_share, margin_rank
FROM status_totals JOIN status_shares USING (status) LEFT JOIN margin_by_status USING (status)
