-- uses: status_totals
SELECT status, project_count, total_profit, mean_profit, mean_margin FROM status_totals
