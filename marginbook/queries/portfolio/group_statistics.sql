-- Statistics of three metrics for every type and every known status, to two places.
-- uses: project_financials
WITH observations AS (
    SELECT dimension, item, metric, value
    FROM (
        UNPIVOT (UNPIVOT project_financials ON project_type, status INTO NAME dimension VALUE item)
        ON efficiency_score, profit, profit_margin INTO NAME metric VALUE value
    )
    WHERE item <> 'Unknown'
)
SELECT dimension, metric, item,
       CAST(row_number() OVER (PARTITION BY dimension, metric ORDER BY item) AS INTEGER) AS position,
       round_even(avg(value) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(value) * 100, 0) / 100 AS std,
       round_even(min(value) * 100, 0) / 100 AS min,
       round_even(max(value) * 100, 0) / 100 AS max,
       count(*) AS count
FROM observations
GROUP BY dimension, metric, item
