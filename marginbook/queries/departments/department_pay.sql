-- uses: costed_entries
SELECT DISTINCT department, annual_salary, rate_is_fallback, hourly_rate
FROM costed_entries
WHERE department IS NOT NULL
