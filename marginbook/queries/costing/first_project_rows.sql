-- The financials of each code's first row in register order.
-- uses: project_financials
SELECT * FROM project_financials
QUALIFY row_number() OVER (PARTITION BY project_code ORDER BY project_type, source_file, row_no) = 1
