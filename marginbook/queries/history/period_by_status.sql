-- uses: snapshot_period_scan
SELECT status, count(*) AS count, avg(profit_margin) AS mean_margin
FROM snapshot_period_scan
WHERE project_type = 'GS' AND status <> 'Unknown'
GROUP BY status
