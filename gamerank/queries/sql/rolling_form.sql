WITH ${games}
SELECT game_id, side, name, row_number() OVER history - 1 AS earlier_games,
  avg(points) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS form,
  date_diff('second', lag(started_at) OVER history, started_at) AS rest_seconds
FROM seats WHERE result IS NOT NULL AND started_at IS NOT NULL
WINDOW history AS (PARTITION BY name ORDER BY started_at, game_id, is_black)
