WITH counted AS (
    SELECT project_code, report_date, profit
    FROM project_snapshots
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY project_code, report_date)
), marked AS (
    SELECT *, max(report_date) OVER (PARTITION BY project_code) AS last_reported,
           count(*) FILTER (profit IS NULL OR profit >= 0) OVER (PARTITION BY project_code ORDER BY report_date)
               AS breaks
    FROM counted
)
SELECT project_code, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS report_dates,
       min(profit) AS worst_profit, arg_max(profit, report_date) AS last_profit,
       max(report_date) = max(last_reported) AS ongoing
FROM marked
WHERE profit < 0
GROUP BY project_code, breaks
HAVING count(*) >= 3
