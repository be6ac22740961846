WITH ${games}
SELECT month, category,
  CAST(row_number() OVER (PARTITION BY month, category ORDER BY gap DESC, game_id) AS INTEGER) AS place,
  game_id, victor AS winner, loser, gap
FROM (SELECT *, opponent_rating - rating AS gap FROM wins)
WHERE month IS NOT NULL AND gap > 0 QUALIFY place <= 10
