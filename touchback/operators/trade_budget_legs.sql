-- uses: league_transactions, read_leagues
WITH moved AS (
    SELECT t.league_id, t.season, t.transaction_id, t.week, unnest(t.waiver_budget) AS b
    FROM league_transactions t
    JOIN read_leagues l ON l.league_id = t.league_id
    WHERE t.type = 'trade' AND l.waiver_type > 0
)
SELECT league_id, season, transaction_id, week, CAST(NULL AS VARCHAR) AS player_id,
       b.receiver AS roster_id_to, b.amount AS waiver_amount, b.sender AS roster_id_from
FROM moved
