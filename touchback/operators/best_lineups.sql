-- uses: player_results, read_players, game_outcomes
WITH scored AS (
    SELECT r.league_id, r.week, r.roster_id, r.season, r.user_id, r.is_starter, p.position, coalesce(r.points, 0) AS points
    FROM player_results r LEFT JOIN read_players p ON p.player_id = r.player_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, week, roster_id, position ORDER BY points DESC) AS place,
           count_if(is_starter) OVER (PARTITION BY league_id, week, roster_id, position) AS started
    FROM scored
), weekly AS (
    SELECT league_id, week, roster_id, any_value(season) AS season, any_value(user_id) AS user_id, bool_or(is_starter) AS played,
           coalesce(sum(points) FILTER (is_starter), 0) AS actual, coalesce(sum(points) FILTER (place <= started), 0) AS best
    FROM ranked GROUP BY ALL
), losses AS (
    SELECT w.league_id, w.roster_id, count(*) AS n
    FROM weekly w JOIN game_outcomes g ON g.league_id = w.league_id AND g.week = w.week AND g.roster_id_root = w.roster_id
    WHERE g.result = 'loss' AND g.points_challenger < w.best GROUP BY ALL
)
SELECT w.league_id, w.roster_id, any_value(w.season) AS season, any_value(w.user_id) AS user_id,
       CAST(sum(w.actual) AS DECIMAL(14,2)) AS points, CAST(sum(w.best) AS DECIMAL(14,2)) AS best_points,
       count_if(w.played AND w.actual = w.best) AS perfect_weeks, coalesce(any_value(l.n), 0) AS winnable_losses
FROM weekly w LEFT JOIN losses l ON l.league_id = w.league_id AND l.roster_id = w.roster_id
GROUP BY w.league_id, w.roster_id
