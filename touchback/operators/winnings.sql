-- uses: paid_placements
SELECT user_id, CAST(sum(payout) AS DECIMAL(14,2)) AS payout FROM paid_placements GROUP BY user_id
