-- The latest fetch of each league's week; points as two-decimal numbers.
SELECT DISTINCT ON (league_id, week, roster_id)
       league_id, week, roster_id, matchup_id, starters,
       list_transform(players_points, lambda p: {'player_id': p.player_id, 'points': CAST(p.points AS DECIMAL(10,2))}) AS players_points,
       fetched_at
FROM lineups l
WHERE fetched_at = (SELECT max(x.fetched_at) FROM lineups x WHERE x.league_id = l.league_id AND x.week = l.week)
