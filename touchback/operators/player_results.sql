-- uses: read_lineups, users, completed_weeks
WITH owned AS (
    SELECT l.*, u.season, u.user_id, u.username
    FROM read_lineups l
    JOIN completed_weeks w ON w.league_id = l.league_id AND w.week = l.week
    JOIN users u ON u.league_id = l.league_id AND u.roster_id = l.roster_id
), entries AS (
    SELECT league_id, season, week, user_id, username, roster_id, matchup_id, starters, unnest(players_points) AS pp
    FROM owned
)
SELECT league_id, season, week, user_id, username, roster_id, matchup_id,
       pp.player_id AS player_id, pp.points AS points,
       coalesce(list_contains(starters, pp.player_id), false) AS is_starter
FROM entries
