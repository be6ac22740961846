WITH ${games},
active AS (
  SELECT DISTINCT name, play_date AS active_on, min(play_date) OVER (PARTITION BY name) AS first_on
  FROM seats WHERE play_date IS NOT NULL
)
SELECT play_date,
  count(DISTINCT name) FILTER (active_on = play_date) AS day_players,
  count(DISTINCT name) FILTER (active_on > play_date - 7) AS week_players,
  count(DISTINCT name) AS month_players,
  count(DISTINCT name) FILTER (first_on = play_date) AS new_players
FROM (SELECT DISTINCT active_on AS play_date FROM active)
JOIN active ON active_on BETWEEN play_date - 29 AND play_date
GROUP BY play_date
