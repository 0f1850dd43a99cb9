-- uses: historical_profit, placement_profit, weekly_wins, consolation_profit
SELECT h.user_id, h.profit AS hist_profit, s1.profit AS scenario_1_profit,
       CAST(s2.profit + 10 * coalesce(w.weekly_wins, 0) AS DECIMAL(14,2)) AS scenario_2_profit,
       s3.profit AS scenario_3_profit
FROM historical_profit h
JOIN placement_profit s1 ON s1.user_id = h.user_id AND s1.scenario = 'scenario_1'
JOIN placement_profit s2 ON s2.user_id = h.user_id AND s2.scenario = 'scenario_2'
LEFT JOIN weekly_wins w ON w.user_id = h.user_id
JOIN consolation_profit s3 ON s3.user_id = h.user_id
