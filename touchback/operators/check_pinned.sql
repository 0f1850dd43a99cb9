-- uses: canonical_schedule
WITH pins AS (
    SELECT DISTINCT league_id, least(team_a, team_b) AS team_a, greatest(team_a, team_b) AS team_b, week
    FROM schedule_rules WHERE rule = 'pin'
), pins_checked AS (
    SELECT p.league_id,
           NOT EXISTS (SELECT 1 FROM canonical_schedule s WHERE s.league_id = p.league_id AND s.team_a = p.team_a
                       AND s.team_b = p.team_b AND s.week = p.week) AS violated
    FROM pins p
)
SELECT l.league_id, CAST(count(j.league_id) AS BIGINT) AS pins,
       CAST(count(*) FILTER (WHERE j.violated) AS BIGINT) AS violations,
       count(*) FILTER (WHERE j.violated) = 0 AS passes
FROM (SELECT DISTINCT league_id FROM schedule_teams) l LEFT JOIN pins_checked j ON j.league_id = l.league_id
GROUP BY l.league_id
