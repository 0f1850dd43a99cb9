-- uses: league_transactions, read_leagues
SELECT t.league_id, t.season, t.type, t.week, t.transaction_id, t.status,
       CASE WHEN l.waiver_type > 0 THEN t.waiver_bid END AS bid,
       t.roster_ids[1] AS roster_id,
       t.adds[1].player_id AS player_add,
       t.drops[1].player_id AS player_drop,
       t.metadata[1].value AS notes
FROM league_transactions t
LEFT JOIN read_leagues l ON l.league_id = t.league_id
WHERE t.type IN ('free_agent', 'waiver')
