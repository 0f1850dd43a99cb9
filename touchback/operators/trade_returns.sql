-- uses: trades, player_results, read_players, users
SELECT DISTINCT t.transaction_id, t.league_id, u.username, coalesce(p.full_name, t.player_id) AS player_name,
       t.player_id, r.week, r.points
FROM trades t
JOIN player_results r ON r.league_id = t.league_id AND r.season = t.season AND r.player_id = t.player_id
                     AND r.is_starter AND r.week >= t.week
JOIN read_players p ON p.player_id = t.player_id
JOIN users u ON u.league_id = t.league_id AND u.roster_id = t.roster_id_to
WHERE t.player_id IS NOT NULL
