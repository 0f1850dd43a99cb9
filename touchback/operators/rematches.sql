-- uses: matchups
WITH games AS (
    SELECT DISTINCT league_id, roster_id_root AS roster_a, roster_id_challenger AS roster_b, week
    FROM matchups WHERE roster_id_root < roster_id_challenger
)
SELECT x.league_id, x.roster_a, x.roster_b, x.week AS week_x, y.week AS week_y, y.week - x.week AS week_diff
FROM games x JOIN games y ON y.league_id = x.league_id AND y.roster_a = x.roster_a AND y.roster_b = x.roster_b
                         AND x.week < y.week
