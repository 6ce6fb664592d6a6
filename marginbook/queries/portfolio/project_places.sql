-- Every project's place from the top and from the bottom by profit and by profit per hour.
-- uses: project_financials
SELECT *,
       row_number() OVER (ORDER BY profit DESC, project_type, source_file, row_no)::INTEGER AS best_profit,
       row_number() OVER (ORDER BY profit, project_type, source_file, row_no)::INTEGER AS worst_profit,
       row_number() OVER (ORDER BY efficiency_score DESC, project_type, source_file, row_no)::INTEGER AS best_score,
       row_number() OVER (ORDER BY efficiency_score, project_type, source_file, row_no)::INTEGER AS worst_score
FROM project_financials
