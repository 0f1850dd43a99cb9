-- uses: trade_player_legs, trade_budget_legs
SELECT * FROM trade_player_legs
UNION ALL
SELECT * FROM trade_budget_legs
