-- uses: compare_scenarios
SELECT * FROM compare_scenarios
