-- uses: dated_entries
SELECT department, count(*) AS entries,
       count(*) FILTER (label_date IS NULL) AS undated_entries,
       count(*) FILTER (lag_days > 13) AS late_entries,
       coalesce(sum(hours) FILTER (lag_days > 13), 0) AS late_hours,
       avg(lag_days) AS mean_lag_days,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM dated_entries
WHERE department IS NOT NULL
GROUP BY department
