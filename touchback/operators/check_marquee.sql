-- uses: first_meetings
WITH per AS (
    SELECT league_id, count(*) AS pairs, bool_and(first_week IS NOT NULL AND NOT banned) AS ok,
           count(DISTINCT first_week) AS weeks
    FROM first_meetings GROUP BY league_id
)
SELECT l.league_id, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs,
       coalesce(p.pairs, 0) = 0 OR (p.ok AND p.weeks = p.pairs) AS passes
FROM (SELECT DISTINCT league_id FROM schedule_teams) l LEFT JOIN per p ON p.league_id = l.league_id
