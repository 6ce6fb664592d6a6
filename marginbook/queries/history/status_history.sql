WITH counted AS (
    SELECT project_code, report_date, arg_max(status, snapshot_id) AS status
    FROM project_snapshots
    WHERE project_type = 'GS' AND status IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY project_code ORDER BY report_date) AS is_new
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY project_code ORDER BY report_date)::INTEGER AS spell_no
    FROM marked
)
SELECT project_code, spell_no, status, min(report_date) AS valid_from,
       lead(min(report_date)) OVER (PARTITION BY project_code ORDER BY spell_no) AS valid_to,
       count(*) AS report_dates
FROM numbered
GROUP BY project_code, spell_no, status
