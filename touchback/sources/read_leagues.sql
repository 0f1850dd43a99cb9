-- The latest fetch of each league, season read as an integer.
SELECT league_id,
       CASE WHEN regexp_full_match(trim(season), '[+-]?[0-9]+') THEN TRY_CAST(trim(season) AS INTEGER) END AS season,
       status,
       settings.playoff_week_start AS playoff_week_start,
       settings.waiver_type AS waiver_type,
       total_rosters, previous_league_id, name, fetched_at
FROM leagues
QUALIFY row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC) = 1
