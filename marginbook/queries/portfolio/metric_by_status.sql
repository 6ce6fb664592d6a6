-- uses: group_statistics
SELECT item AS status, mean, std, min, max, count
FROM group_statistics
WHERE dimension = 'status' AND metric = 'efficiency_score'
