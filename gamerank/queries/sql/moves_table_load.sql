WITH ${tokens}
FROM plies
