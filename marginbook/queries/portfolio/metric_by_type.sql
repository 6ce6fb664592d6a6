-- uses: group_statistics
SELECT item AS project_type, mean, std, min, max, count
FROM group_statistics
WHERE dimension = 'project_type' AND metric = 'efficiency_score'
