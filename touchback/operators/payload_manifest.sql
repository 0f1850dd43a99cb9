-- uses: read_leagues, completed_weeks
SELECT league_id, p AS payload, CAST(NULL AS INTEGER) AS week
FROM read_leagues, (VALUES ('league'), ('users'), ('rosters'), ('state')) v(p)
UNION ALL
SELECT league_id, p, week
FROM completed_weeks, (VALUES ('matchups'), ('transactions')) v(p)
