-- uses: margin_fences
SELECT project_type, source_file, row_no, project_code, profit_margin,
       if(profit_margin < lower_fence, 'low', 'high') AS side,
       if(profit_margin < lower_fence, lower_fence, upper_fence) AS fence
FROM margin_fences
WHERE NOT is_usual
