-- The current financials as history stores them: to six places, then to two.
-- uses: project_financials
SELECT DATE '2024-09-30' AS report_date, project_code, project_name, project_type, status,
       round(COLUMNS('^(contract_price|purchase_cost|labor_cost|total_cost|profit)$')::DECIMAL(30, 6), 2)
           ::DECIMAL(15, 2),
       round(profit_margin::DECIMAL(30, 6), 2)::DECIMAL(5, 2) AS profit_margin,
       round(COLUMNS('total_hours|efficiency_score')::DECIMAL(30, 6), 2)::DECIMAL(10, 2)
FROM project_financials
