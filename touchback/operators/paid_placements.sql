-- uses: read_past_placements
SELECT * FROM read_past_placements
WHERE season IS NOT NULL AND year IS NOT NULL AND placement IS NOT NULL AND username IS NOT NULL
  AND user_id IS NOT NULL AND payout IS NOT NULL AND payout > 0 AND year >= 2019
