WITH ${games}
SELECT eco, opening, count(*) // 2 AS games, count(*) FILTER (winner = 'W') // 2 AS white_wins,
  count(*) FILTER (winner = 'B') // 2 AS black_wins, count(*) FILTER (winner = 'D') // 2 AS draws,
  avg(white_points) AS white_score, count(DISTINCT name) AS players
FROM sides WHERE eco IS NOT NULL AND opening IS NOT NULL AND result IS NOT NULL GROUP BY ALL
