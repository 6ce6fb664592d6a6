-- uses: type_comparison
SELECT project_type, total_profit FROM type_comparison WHERE is_best
