-- uses: read_final_placements, read_leagues
-- Prizes in whole cents, rounded half away from zero with integer arithmetic.
WITH leagues_done AS (
    SELECT DISTINCT f.league_id, l.total_rosters
    FROM read_final_placements f JOIN read_leagues l ON l.league_id = f.league_id
), rules AS (
    SELECT * FROM (VALUES ('scenario_1', 0), ('scenario_2', 140), ('scenario_3', 50)) v(scenario, reserve)
), places AS (
    SELECT * FROM (VALUES (1, 225), (2, 150), (3, 45)) v(placement, share)
), raw AS (
    SELECT d.league_id, r.scenario, p.placement,
           (CAST(50 * d.total_rosters AS BIGINT) - r.reserve) * p.share * 100 AS num
    FROM leagues_done d, rules r, places p
)
SELECT league_id, scenario, placement,
       CAST(sign(num) * ((abs(num) * 2 + 420) // 840) / 100.0 AS DECIMAL(12,2)) AS prize
FROM raw
