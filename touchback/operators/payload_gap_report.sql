-- uses: payload_manifest
SELECT league_id, payload, week FROM payload_manifest m
WHERE (payload = 'league' AND NOT EXISTS (SELECT 1 FROM leagues x WHERE x.league_id = m.league_id))
   OR (payload = 'users' AND NOT EXISTS (SELECT 1 FROM members x WHERE x.league_id = m.league_id))
   OR (payload = 'rosters' AND NOT EXISTS (SELECT 1 FROM rosters x WHERE x.league_id = m.league_id))
   OR (payload = 'state' AND NOT EXISTS (SELECT 1 FROM season_state))
   OR (payload = 'matchups' AND NOT EXISTS (SELECT 1 FROM lineups x WHERE x.league_id = m.league_id AND x.week = m.week))
