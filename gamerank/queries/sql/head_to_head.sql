WITH ${games}
SELECT name AS player_a, opponent AS player_b, count(*) AS games, count(*) FILTER (points = 1) AS a_wins,
  count(*) FILTER (points = 0) AS b_wins, count(*) FILTER (points = 0.5) AS draws, max(game_id) AS last_game_id
FROM seats WHERE name < opponent AND result IS NOT NULL GROUP BY ALL
