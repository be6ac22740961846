WITH ${games}
SELECT play_date, name AS winner, opponent AS loser, count(*) AS games, count(*) FILTER (points = 1) AS wins,
  wins / sum(wins) OVER (PARTITION BY opponent) AS loss_share
FROM seats WHERE name <> opponent AND result IS NOT NULL AND play_date IS NOT NULL
GROUP BY play_date, name, opponent
QUALIFY wins >= 10 AND 10 * wins >= 9 * games
