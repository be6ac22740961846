WITH ${games},
cells AS (
  SELECT month, category, winner, count(DISTINCT game_id) AS games, count(DISTINCT name) AS players
  FROM sides WHERE is_standard AND result IS NOT NULL AND month IS NOT NULL
  GROUP BY CUBE (month, category, winner)
)
SELECT coalesce(month, 'ALL') AS month, coalesce(category, 'ALL') AS category, coalesce(winner, 'ALL') AS winner,
  games, players
FROM cells WHERE games > 0
