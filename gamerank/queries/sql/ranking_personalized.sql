WITH RECURSIVE ${games},
anchors AS (SELECT name FROM seats WHERE rating IS NOT NULL GROUP BY name ORDER BY max(rating) DESC, name LIMIT 10),
nodes AS (SELECT 0 AS part, name, if(name IN (FROM anchors), 1, 0) AS restart, 5 AS iterations FROM players),
beats AS (SELECT 0 AS part, victor, loser, 1e0 AS weight FROM wins),
${pagerank}
SELECT name, restart = 1 AS anchor, outerPRgraph / count(*) OVER () AS score FROM scores JOIN nodes USING (name)
