-- uses: status_totals
SELECT CAST(row_number() OVER (ORDER BY round(mean_margin, 6) DESC, status) AS INTEGER) AS margin_rank,
       status, mean_margin
FROM status_totals
WHERE status <> 'Unknown'
