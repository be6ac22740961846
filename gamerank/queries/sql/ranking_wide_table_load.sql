WITH RECURSIVE ${games},
scopes(part) AS (VALUES ('all'), ('Classical'), ('Bullet'), ('Blitz')),
nodes AS (SELECT part, name, 1 AS restart, 5 AS iterations FROM players, scopes),
beats AS (SELECT part, victor, loser, 1e0 AS weight FROM wins JOIN scopes ON part IN ('all', category)),
${pagerank}
SELECT name,
  max(s.innerPRgraph) FILTER (part = 'all') AS innerPRgraph,
  max(s.innerPRgraph) FILTER (part = 'Classical') AS innerPRgraphClass,
  max(s.innerPRgraph) FILTER (part = 'Bullet') AS innerPRgraphBullet,
  max(s.innerPRgraph) FILTER (part = 'Blitz') AS innerPRgraphBlitz,
  max(s.outerPRgraph) FILTER (part = 'all') AS outerPRgraph,
  max(s.outerPRgraph) FILTER (part = 'Classical') AS outerPRgraphClass,
  max(s.outerPRgraph) FILTER (part = 'Bullet') AS outerPRgraphBullet,
  max(s.outerPRgraph) FILTER (part = 'Blitz') AS outerPRgraphBlitz
FROM scores AS s GROUP BY name
