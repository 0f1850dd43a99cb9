-- uses: team_scores
SELECT r.league_id, r.season, r.week, r.matchup_id,
       r.roster_id AS roster_id_root, r.user_id AS user_id_root, r.username AS username_root, r.points AS points_root,
       c.roster_id AS roster_id_challenger, c.user_id AS user_id_challenger, c.username AS username_challenger,
       c.points AS points_challenger
FROM team_scores r
JOIN team_scores c ON c.league_id = r.league_id AND c.week = r.week AND c.matchup_id = r.matchup_id
                  AND c.roster_id <> r.roster_id
