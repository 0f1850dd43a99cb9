-- uses: read_prize_table, paid_placements, buy_ins
WITH won AS (
    SELECT p.user_id, z.scenario, sum(z.prize) AS won
    FROM paid_placements p JOIN read_prize_table z ON z.placement = p.placement
    GROUP BY p.user_id, z.scenario
), grid AS (
    SELECT b.user_id, b.seasons, s.scenario
    FROM buy_ins b, (SELECT DISTINCT scenario FROM read_prize_table) s
)
SELECT g.scenario, g.user_id, CAST(coalesce(w.won, 0) AS DECIMAL(14,2)) AS winnings,
       CAST(coalesce(w.won, 0) - 50 * g.seasons AS DECIMAL(14,2)) AS profit
FROM grid g LEFT JOIN won w ON w.user_id = g.user_id AND w.scenario = g.scenario
