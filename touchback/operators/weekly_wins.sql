-- uses: weekly_high_scores
SELECT user_id, count(DISTINCT (league_id, week)) AS weekly_wins
FROM weekly_high_scores WHERE user_id IS NOT NULL GROUP BY user_id
