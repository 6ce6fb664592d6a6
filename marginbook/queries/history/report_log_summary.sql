WITH members AS (
    SELECT *, json_extract(CASE WHEN json_valid(summary) THEN summary END, '$.total_profit') AS member
    FROM report_log
    WHERE report_type IS NOT NULL AND report_date IS NOT NULL
), profits AS (
    SELECT *, CASE WHEN regexp_matches(member::VARCHAR, '^-?[0-9]') THEN TRY_CAST(member AS DOUBLE) END AS profit
    FROM members
)
SELECT report_type, CAST(date_trunc('month', report_date) AS DATE) AS month_start,
       count(*) AS reports, count(DISTINCT file_path) AS files, count(*) - count(profit) AS without_profit,
       min(profit) AS min_profit, max(profit) AS max_profit,
       first(profit ORDER BY report_date DESC, log_id DESC) FILTER (profit IS NOT NULL) AS latest_profit
FROM profits
GROUP BY ALL
