-- uses: weekly_activity
SELECT week, total_hours, position FROM weekly_activity
