-- uses: status_history
SELECT a.status AS from_status, b.status AS to_status,
       count(*) AS transitions, count(DISTINCT a.project_code) AS projects,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share,
       avg(b.valid_from - a.valid_from) AS mean_days, median(b.valid_from - a.valid_from) AS median_days
FROM status_history a JOIN status_history b ON b.project_code = a.project_code AND b.spell_no = a.spell_no + 1
GROUP BY a.status, b.status
