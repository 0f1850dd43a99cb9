-- uses: read_transactions, completed_weeks
SELECT t.league_id, w.season, t.week, t.transaction_id, t.type, t.status, t.roster_ids, t.adds, t.drops,
       t.metadata, t.waiver_bid, t.waiver_budget
FROM read_transactions t
JOIN completed_weeks w ON w.league_id = t.league_id AND w.week = t.week
