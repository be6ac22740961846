WITH RECURSIVE ${games},
nodes AS (SELECT 0 AS part, name, 1 AS restart, 5 AS iterations FROM players),
beats AS (
  SELECT 0 AS part, victor, loser, 1 / (1 + (max(play_date) OVER () - play_date) / 30e0) AS weight
  FROM wins WHERE play_date IS NOT NULL
),
${pagerank}
SELECT name, outerPRgraph AS score FROM scores
