-- uses: read_past_placements
SELECT user_id, count(*) AS titles, CAST(50 * count(*) AS DECIMAL(14,2)) AS winning
FROM read_past_placements
WHERE placement = 4 AND year >= 2019 AND season IS NOT NULL AND username IS NOT NULL
  AND user_id IS NOT NULL AND payout IS NOT NULL
GROUP BY user_id
