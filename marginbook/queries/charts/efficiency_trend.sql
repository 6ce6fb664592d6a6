-- uses: project_financials
SELECT *, intercept + slope * min_hours AS score_at_min, intercept + slope * max_hours AS score_at_max
FROM (
    SELECT count(*) AS points,
           CASE WHEN count(DISTINCT total_hours) > 1 THEN regr_slope(efficiency_score, total_hours) END AS slope,
           CASE WHEN slope IS NOT NULL THEN regr_intercept(efficiency_score, total_hours) END AS intercept,
           min(total_hours) AS min_hours, max(total_hours) AS max_hours
    FROM project_financials
    WHERE total_hours > 0
    HAVING count(*) > 2
)
