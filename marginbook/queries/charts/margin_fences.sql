-- Every project with the margin quartiles of its type and the fences beyond them.
-- uses: project_financials
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       profit_margin BETWEEN lower_fence AND upper_fence AS is_usual
FROM project_financials JOIN (
    SELECT project_type, quantile_cont(profit_margin, 0.25) AS q1, median(profit_margin) AS median,
           quantile_cont(profit_margin, 0.75) AS q3
    FROM project_financials
    GROUP BY project_type
) USING (project_type)
