-- uses: league_transactions
WITH added AS (
    SELECT league_id, season, transaction_id, week, drops, unnest(adds) AS a
    FROM league_transactions WHERE type = 'trade'
)
SELECT league_id, season, transaction_id, week, a.player_id AS player_id, a.roster_id AS roster_id_to,
       CAST(NULL AS BIGINT) AS waiver_amount,
       list_filter(drops, lambda d: d.player_id = a.player_id)[1].roster_id AS roster_id_from
FROM added
WHERE len(list_filter(drops, lambda d: d.player_id = a.player_id)) > 0
