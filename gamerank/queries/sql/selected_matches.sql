WITH ${games}
SELECT game_id, category, winner, white, black FROM decisive WHERE starts_with(category, 'B')
