-- uses: buy_ins, winnings
SELECT b.user_id, b.seasons, b.total_buy_in,
       CAST(coalesce(w.payout, 0) AS DECIMAL(14,2)) AS payout,
       CAST(coalesce(w.payout, 0) - b.total_buy_in AS DECIMAL(14,2)) AS profit
FROM buy_ins b LEFT JOIN winnings w ON w.user_id = b.user_id
