WITH ${games}, ${player_ids}
FROM ids
