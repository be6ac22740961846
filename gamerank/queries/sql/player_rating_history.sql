WITH ${games}
SELECT name, category, play_date, count(*) AS games,
  first(rating ORDER BY started_at, game_id, is_black) AS first_rating,
  last(rating ORDER BY started_at, game_id, is_black) AS last_rating,
  min(rating) AS low_rating, max(rating) AS high_rating,
  last_rating - lag(last_rating) OVER (PARTITION BY name, category ORDER BY play_date) AS rating_change
FROM seats WHERE is_standard AND started_at IS NOT NULL AND rating IS NOT NULL
GROUP BY name, category, play_date
