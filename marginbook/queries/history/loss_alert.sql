-- uses: snapshot_period_scan
SELECT 'loss_making_projects' AS alert, 'high' AS severity, count(*) AS row_count,
       -sum(profit)::DECIMAL(25, 2) AS total_loss
FROM snapshot_period_scan
WHERE profit < 0
HAVING count(*) > 0
