-- uses: dated_entries
WITH calendar AS (
    SELECT department,
           CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM dated_entries
    WHERE department IS NOT NULL AND week_start IS NOT NULL
    GROUP BY department
), weeks AS (
    SELECT c.department, c.week_start,
           coalesce(sum(hours) FILTER (e.week_start = c.week_start), 0) AS hours,
           count(DISTINCT project_code) FILTER (e.week_start = c.week_start) AS active_projects,
           count(DISTINCT project_code) AS active_projects_4w
    FROM calendar c LEFT JOIN dated_entries e
        ON e.department = c.department AND e.week_start BETWEEN c.week_start - 21 AND c.week_start
    GROUP BY c.department, c.week_start
)
SELECT department, week_start, hours, active_projects,
       lag(hours) OVER (PARTITION BY department ORDER BY week_start) AS previous_hours,
       avg(hours) OVER (PARTITION BY department ORDER BY week_start ROWS 3 PRECEDING) AS mean_hours_4w,
       active_projects_4w
FROM weeks
