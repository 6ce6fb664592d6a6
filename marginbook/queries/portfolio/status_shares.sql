-- uses: status_totals
SELECT status, project_count,
       100 * project_count / sum(project_count) OVER () AS project_share,
       100 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share
FROM status_totals
