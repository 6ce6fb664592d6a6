-- uses: margin_fences
SELECT project_type, count(*) AS project_count, q1, median, q3,
       min(profit_margin) FILTER (is_usual) AS lower_whisker,
       max(profit_margin) FILTER (is_usual) AS upper_whisker,
       count(*) FILTER (NOT is_usual) AS outlier_count
FROM margin_fences
GROUP BY ALL
