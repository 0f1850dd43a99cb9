-- The latest fetched version of each transaction.
SELECT league_id, week, transaction_id, type, status, roster_ids, adds, drops, metadata,
       settings.waiver_bid AS waiver_bid, waiver_budget, fetched_at
FROM transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC) = 1
