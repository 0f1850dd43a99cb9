-- uses: compare_scenarios
WITH long AS (
    SELECT 'hist_profit' AS series, hist_profit AS profit FROM compare_scenarios
    UNION ALL SELECT 'scenario_1_profit', scenario_1_profit FROM compare_scenarios
    UNION ALL SELECT 'scenario_2_profit', scenario_2_profit FROM compare_scenarios
    UNION ALL SELECT 'scenario_3_profit', scenario_3_profit FROM compare_scenarios
), binned AS (
    SELECT series, least(CAST(floor((profit + 200) / 25) AS INTEGER) + 1, 23) AS bin, count(*) AS users
    FROM long WHERE profit BETWEEN -200 AND 375 GROUP BY ALL
), grid AS (
    SELECT s.series, CAST(b AS INTEGER) AS bin
    FROM (VALUES ('hist_profit'), ('scenario_1_profit'), ('scenario_2_profit'), ('scenario_3_profit')) s(series),
         range(1, 24) t(b)
)
SELECT g.series, g.bin, CAST(-200 + (g.bin - 1) * 25 AS DOUBLE) AS bin_low, CAST(-200 + g.bin * 25 AS DOUBLE) AS bin_high,
       coalesce(b.users, 0) AS users
FROM grid g LEFT JOIN binned b ON b.series = g.series AND b.bin = g.bin
