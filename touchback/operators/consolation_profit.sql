-- uses: placement_profit, consolation_winnings
SELECT p.user_id, CAST(coalesce(c.winning, 0) AS DECIMAL(14,2)) AS winning,
       CAST(p.profit + coalesce(c.winning, 0) AS DECIMAL(14,2)) AS profit
FROM placement_profit p LEFT JOIN consolation_winnings c ON c.user_id = p.user_id
WHERE p.scenario = 'scenario_3'
