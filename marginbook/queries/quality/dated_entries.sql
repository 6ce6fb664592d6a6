-- Every costed entry with the date its week label means, found by trying each day of the year before.
-- uses: costed_entries
WITH days AS (
    SELECT received_on, received_on - CAST(unnest(generate_series(0, 365)) AS INTEGER) AS candidate
    FROM (SELECT DISTINCT received_on FROM costed_entries)
), meanings AS (
    SELECT received_on, month(candidate) || '/' || day(candidate) AS label, max(candidate) AS label_date
    FROM days
    GROUP BY ALL
), labelled AS (
    SELECT *, CASE WHEN regexp_full_match(week, '[0-9]{1,2}/[0-9]{1,2}')
                   THEN regexp_replace(week, '(^|/)0', '\1', 'g') END AS label
    FROM costed_entries
)
SELECT *, CAST(date_trunc('week', label_date) AS DATE) AS week_start, received_on - label_date AS lag_days
FROM labelled LEFT JOIN meanings USING (received_on, label)
