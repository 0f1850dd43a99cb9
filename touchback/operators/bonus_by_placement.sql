-- uses: read_final_placements, weekly_wins_by_league
SELECT f.placement,
       CAST(sum(coalesce(w.weekly_wins, 0)) AS BIGINT) AS weekly_wins,
       CAST(10 * sum(coalesce(w.weekly_wins, 0)) AS BIGINT) AS weekly_payout,
       count(DISTINCT f.league_id) AS seasons,
       CAST(10 * sum(coalesce(w.weekly_wins, 0)) AS DOUBLE) / count(DISTINCT f.league_id) AS avg_final_payout
FROM read_final_placements f
LEFT JOIN weekly_wins_by_league w ON w.user_id = f.user_id AND w.league_id = f.league_id
GROUP BY f.placement
