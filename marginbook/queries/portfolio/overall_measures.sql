-- The portfolio's totals and counts, one per row.
-- uses: overall_profitability
UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM overall_profitability) ON COLUMNS(*) INTO NAME measure VALUE value
