WITH ${games}, ${player_ids}
SELECT game_id, won.id AS src, lost.id AS dst, category, winner, white, black
FROM wins JOIN ids AS won ON won.name = victor JOIN ids AS lost ON lost.name = loser
