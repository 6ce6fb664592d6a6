-- uses: weekly_activity
SELECT week, active_projects, position FROM weekly_activity
