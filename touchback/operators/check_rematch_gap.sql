-- uses: matchups, rematches
SELECT l.league_id, CAST(min(r.week_diff) AS INTEGER) AS closest_gap,
       coalesce(min(r.week_diff) > 3, true) AS passes
FROM (SELECT DISTINCT league_id FROM matchups) l
LEFT JOIN rematches r ON r.league_id = l.league_id
GROUP BY l.league_id
