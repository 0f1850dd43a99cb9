-- uses: matchups
WITH o AS (
    SELECT *, CASE WHEN points_root > points_challenger THEN 'win'
                   WHEN points_root < points_challenger THEN 'loss' ELSE 'tie' END AS result
    FROM matchups
)
SELECT user_id_root AS user_id,
       arg_max_null(username_root, {'season': season, 'week': week, 'league_id': league_id}) AS username,
       count_if(result = 'win') AS wins,
       count_if(result = 'loss') AS losses,
       CAST(sum(points_root) AS DECIMAL(14,2)) AS points,
       CAST(sum(points_root) AS DOUBLE) / count(points_root) AS mean_points,
       count_if(result = 'tie') AS ties
FROM o
GROUP BY user_id_root
