-- Every entry with all its columns, its pay and its cost.
-- uses: timesheet_scan
SELECT *, annual_salary / 2080 AS hourly_rate, hours * (annual_salary / 2080) AS labor_cost
FROM (
    SELECT e.*,
           CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_on,
           s.annual_salary IS NULL AS rate_is_fallback,
           coalesce(s.annual_salary, (SELECT avg(annual_salary) FROM salaries)) AS annual_salary
    FROM timesheet_scan e LEFT JOIN salaries s USING (department)
)
