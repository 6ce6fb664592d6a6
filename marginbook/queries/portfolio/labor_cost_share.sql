-- uses: financial_highlights
SELECT labor_cost_percentage FROM financial_highlights
