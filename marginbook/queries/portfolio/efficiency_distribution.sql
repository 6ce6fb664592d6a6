-- uses: project_financials
SELECT avg(efficiency_score) AS mean, median(efficiency_score) AS median, stddev_samp(efficiency_score) AS std,
       quantile_cont(efficiency_score, 0.25) AS p25, quantile_cont(efficiency_score, 0.5) AS p50,
       quantile_cont(efficiency_score, 0.75) AS p75, quantile_cont(efficiency_score, 0.9) AS p90
FROM project_financials
HAVING count(*) > 0
