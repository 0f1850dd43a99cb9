-- uses: trades, league_transactions, player_results
WITH legs AS (
    SELECT row_number() OVER () AS leg, t.*
    FROM trades t JOIN league_transactions x ON x.transaction_id = t.transaction_id AND x.status = 'complete'
), returned AS (
    SELECT l.leg, l.transaction_id, l.league_id, l.roster_id_to, l.roster_id_from,
           coalesce(any_value(l.waiver_amount), 0) AS budget, coalesce(sum(r.points), 0) AS points
    FROM legs l LEFT JOIN player_results r ON r.league_id = l.league_id AND r.player_id = l.player_id
         AND r.roster_id = l.roster_id_to AND r.is_starter AND r.week >= l.week
    GROUP BY l.leg, l.transaction_id, l.league_id, l.roster_id_to, l.roster_id_from
), sides AS (
    SELECT transaction_id, league_id, roster_id_to AS roster_id, points AS received, 0 AS given, budget FROM returned
    UNION ALL
    SELECT transaction_id, league_id, roster_id_from, 0, points, -budget FROM returned
)
SELECT transaction_id, league_id, roster_id, CAST(sum(received) AS DECIMAL(14,2)) AS received_points,
       CAST(sum(given) AS DECIMAL(14,2)) AS given_points, CAST(sum(received) - sum(given) AS DECIMAL(14,2)) AS net_points,
       CAST(sum(budget) AS BIGINT) AS net_budget
FROM sides WHERE roster_id IS NOT NULL
GROUP BY transaction_id, league_id, roster_id
