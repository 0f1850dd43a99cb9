-- Each league's latest roster list.
SELECT DISTINCT ON (league_id, roster_id) league_id, roster_id, owner_id, co_owners, players
FROM rosters r
WHERE fetched_at = (SELECT max(x.fetched_at) FROM rosters x WHERE x.league_id = r.league_id)
