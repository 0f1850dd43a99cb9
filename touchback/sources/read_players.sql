-- The player catalog with missing names as NULL.
SELECT player_id,
       CASE WHEN trim(full_name) = '' OR full_name IN ('nan', 'None') THEN NULL ELSE full_name END AS full_name,
       position, team, status, search_rank
FROM players
