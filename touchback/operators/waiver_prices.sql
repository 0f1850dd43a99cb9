-- uses: free_agent_moves
WITH claims AS (
    SELECT league_id, season, week, player_add AS player_id, roster_id, bid, status = 'complete' AS won
    FROM free_agent_moves
    WHERE type = 'waiver' AND status IN ('complete', 'failed') AND player_add IS NOT NULL AND bid IS NOT NULL AND roster_id IS NOT NULL
), priced AS (
    SELECT c.*, (SELECT max(o.bid) FROM claims o WHERE NOT o.won AND o.league_id = c.league_id AND o.week = c.week
                 AND o.player_id = c.player_id AND o.roster_id <> c.roster_id AND o.bid <= c.bid) AS rival
    FROM claims c
)
SELECT season, player_id, count(*) AS claims, count_if(won) AS won, CAST(median(bid) FILTER (won) AS DOUBLE) AS median_bid,
       CAST(coalesce(sum(bid - coalesce(rival, 0)) FILTER (won), 0) AS BIGINT) AS overpaid
FROM priced GROUP BY season, player_id
