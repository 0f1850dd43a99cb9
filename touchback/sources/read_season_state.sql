-- The latest snapshot of the season clock.
SELECT CASE WHEN regexp_full_match(trim(season), '[+-]?[0-9]+') THEN TRY_CAST(trim(season) AS INTEGER) END AS season,
       week, fetched_at
FROM season_state
ORDER BY fetched_at DESC
LIMIT 1
