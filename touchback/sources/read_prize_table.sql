-- One prize per scenario and integer place.
WITH places AS (
    SELECT CAST(trim(placement) AS INTEGER) AS place, scenario_1, scenario_2, scenario_3
    FROM prize_rules
    WHERE regexp_full_match(trim(placement), '[+-]?[0-9]+')
)
SELECT 'scenario_1' AS scenario, place AS placement, CAST(scenario_1 AS DECIMAL(12,2)) AS prize FROM places
UNION ALL SELECT 'scenario_2', place, CAST(scenario_2 AS DECIMAL(12,2)) FROM places
UNION ALL SELECT 'scenario_3', place, CAST(scenario_3 AS DECIMAL(12,2)) FROM places
