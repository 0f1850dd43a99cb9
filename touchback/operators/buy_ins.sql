-- uses: users
SELECT user_id, count(DISTINCT league_id) AS seasons,
       CAST(35 * count(DISTINCT league_id) AS DECIMAL(14,2)) AS total_buy_in
FROM users GROUP BY user_id
