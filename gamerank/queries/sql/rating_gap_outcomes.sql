WITH ${games}
SELECT category, CAST(floor(gap / 50) * 50 AS INTEGER) AS gap_from, count(*) AS games,
  avg(white_points) AS actual_score, avg(1 / (1 + pow(10, -gap / 400))) AS expected_score
FROM (SELECT *, white_rating - black_rating AS gap FROM games)
WHERE is_standard AND result IS NOT NULL AND gap IS NOT NULL GROUP BY ALL
