-- uses: matchups
SELECT *, CASE WHEN points_root > points_challenger THEN 'win' ELSE 'loss' END AS result
FROM matchups
