WITH ${games}
SELECT name, category, count(*) AS games, count(*) FILTER (side = 'white') AS as_white,
  count(*) FILTER (points = 1) AS wins, count(*) FILTER (points = 0.5) AS draws,
  count(*) FILTER (points = 0) AS losses, max(rating) AS peak_rating, avg(opponent_rating) AS mean_opponent_rating
FROM seats WHERE is_standard AND result IS NOT NULL GROUP BY ALL
