-- uses: costed_entries
SELECT department, to_timestamp(epoch(first_day)) AS window_start, to_timestamp(epoch(first_day + 7)) AS window_end,
       count(*) AS entries, sum(hours) AS total_hours, sum(labor_cost) AS labor_cost
FROM (SELECT *, received_on - CAST(unnest(range(7)) AS INTEGER) AS first_day FROM costed_entries)
WHERE department IS NOT NULL
GROUP BY department, first_day
