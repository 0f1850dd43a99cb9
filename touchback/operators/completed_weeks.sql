-- uses: read_leagues, read_season_state
-- Weeks 1 to cut-off minus 1: the playoff start for past seasons, else the current week.
WITH c AS (
    SELECT l.league_id, l.season,
           CASE WHEN l.season < s.season THEN l.playoff_week_start ELSE s.week END AS cutoff
    FROM read_leagues l, read_season_state s
)
SELECT league_id, season, CAST(w AS INTEGER) AS week
FROM c, range(1, cutoff) t(w)
WHERE season IS NOT NULL AND cutoff > 1
