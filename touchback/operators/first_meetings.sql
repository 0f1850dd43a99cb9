-- uses: canonical_schedule
WITH pairs AS (
    SELECT DISTINCT league_id, least(team_a, team_b) AS team_a, greatest(team_a, team_b) AS team_b
    FROM schedule_rules WHERE rule = 'marquee'
)
SELECT p.league_id, p.team_a, p.team_b, min(s.week) AS first_week,
       coalesce(min(s.week) IN (1, 14), false) AS banned
FROM pairs p
LEFT JOIN canonical_schedule s ON s.league_id = p.league_id AND s.team_a = p.team_a AND s.team_b = p.team_b
GROUP BY p.league_id, p.team_a, p.team_b
