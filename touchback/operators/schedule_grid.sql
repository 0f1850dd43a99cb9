-- uses: schedule_long
SELECT league_id, week,
       max(CASE WHEN slot = 1 THEN mu END) AS slot_1, max(CASE WHEN slot = 2 THEN mu END) AS slot_2,
       max(CASE WHEN slot = 3 THEN mu END) AS slot_3, max(CASE WHEN slot = 4 THEN mu END) AS slot_4,
       max(CASE WHEN slot = 5 THEN mu END) AS slot_5, max(CASE WHEN slot = 6 THEN mu END) AS slot_6,
       max(CASE WHEN slot = 7 THEN mu END) AS slot_7, max(CASE WHEN slot = 8 THEN mu END) AS slot_8
FROM schedule_long GROUP BY league_id, week
