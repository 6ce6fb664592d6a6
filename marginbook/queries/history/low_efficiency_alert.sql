-- uses: snapshot_period_scan
SELECT 'low_efficiency' AS alert, 'medium' AS severity, count(*) AS row_count
FROM snapshot_period_scan
WHERE efficiency_score < 100 AND total_hours > 0
HAVING count(*) > 0
