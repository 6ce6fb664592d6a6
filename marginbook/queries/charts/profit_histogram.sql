-- uses: project_financials
WITH span AS (
    SELECT min(profit) AS low, (max(profit) - min(profit)) / 30 AS width, if(width = 0, 1, 30) AS last_bin
    FROM project_financials
    HAVING count(*) > 0
), bins AS (
    SELECT CAST(bin AS INTEGER) AS bin, low + (bin - 1) * width AS lower_edge, low + bin * width AS upper_edge, last_bin
    FROM (SELECT *, unnest(generate_series(1, last_bin)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(profit) AS project_count
FROM bins LEFT JOIN project_financials ON profit >= lower_edge AND (profit < upper_edge OR bin = last_bin)
GROUP BY ALL
