SELECT season, year, placement, username, user_id, payout FROM past_placements
