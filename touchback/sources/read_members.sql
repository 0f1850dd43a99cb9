-- Each league's latest member list.
SELECT DISTINCT ON (league_id, user_id) league_id, user_id, display_name, team_name, is_owner
FROM members m
WHERE fetched_at = (SELECT max(x.fetched_at) FROM members x WHERE x.league_id = m.league_id)
