-- uses: read_players
SELECT * FROM read_players
