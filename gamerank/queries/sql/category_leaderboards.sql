WITH RECURSIVE ${games},
nodes AS (
  SELECT part, name, 1 AS restart, 5 AS iterations FROM players, (SELECT DISTINCT category AS part FROM wins)
),
beats AS (SELECT category AS part, victor, loser, 1e0 AS weight FROM wins),
${pagerank}
SELECT part AS category,
  CAST(row_number() OVER (PARTITION BY part ORDER BY round(outerPRgraph, 6) DESC, name) AS INTEGER) AS place,
  name, outerPRgraph AS score, wins
FROM scores JOIN (SELECT part, victor AS name, count(*) AS wins FROM beats GROUP BY ALL) USING (part, name)
QUALIFY place <= 50
