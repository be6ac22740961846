WITH RECURSIVE ${games},
nodes AS (SELECT 0 AS part, name, 1 AS restart, 20 AS iterations FROM players),
beats AS (SELECT 0 AS part, victor, loser, 1e0 AS weight FROM wins),
${pagerank},
moves AS (
  SELECT step, score, abs(score - lag(score) OVER (PARTITION BY name ORDER BY step)) AS moved
  FROM scaled WHERE direction = 'outer'
)
SELECT step AS round_no, if(avg(moved) < 1e-7, 0, avg(moved)) AS mean_change,
  if(max(moved) < 1e-7, 0, max(moved)) AS max_change, max(score) AS top_score
FROM moves WHERE step > 0 GROUP BY step
