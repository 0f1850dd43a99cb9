-- The unshuffled schedule of each league over 14 weeks, by the circle method.
WITH teams AS (
    SELECT DISTINCT league_id, team FROM schedule_teams
), seats AS (
    SELECT league_id, team, row_number() OVER (PARTITION BY league_id ORDER BY team) - 1 AS seat,
           count(*) OVER (PARTITION BY league_id) AS n
    FROM teams
), sizes AS (
    SELECT DISTINCT league_id, n, n + n % 2 AS m FROM seats WHERE n >= 2
), slots AS (
    SELECT s.league_id, s.m, CAST(w AS INTEGER) AS week, (w - 1) % (s.m - 1) AS r, j
    FROM sizes s, range(1, 15) t(w), range(0, 8) u(j)
    WHERE j < s.m // 2
), games AS (
    SELECT league_id, week, CAST(j + 1 AS INTEGER) AS slot,
           (j + r * (m // 2)) % (m - 1) AS sx,
           CASE WHEN j = 0 THEN m - 1 ELSE (m - 1 - j + r * (m // 2)) % (m - 1) END AS sy
    FROM slots
), named AS (
    SELECT g.league_id, g.week, g.slot, x.team AS tx, y.team AS ty
    FROM games g
    LEFT JOIN seats x ON x.league_id = g.league_id AND x.seat = g.sx
    LEFT JOIN seats y ON y.league_id = g.league_id AND y.seat = g.sy
)
SELECT league_id, week, slot,
       CASE WHEN tx IS NOT NULL AND ty IS NOT NULL THEN least(tx, ty) ELSE coalesce(tx, ty) END AS team_a,
       CASE WHEN tx IS NOT NULL AND ty IS NOT NULL THEN greatest(tx, ty) END AS team_b
FROM named
