SELECT league_id, year, placement, username, user_id, payout, playoff FROM final_placements
