-- uses: canonical_schedule
SELECT league_id, week, slot,
       CASE WHEN team_b IS NULL THEN '[' || team_a || ']' ELSE '[' || team_a || ', ' || team_b || ']' END AS mu
FROM canonical_schedule
