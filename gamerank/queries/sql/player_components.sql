WITH RECURSIVE ${games},
links AS (FROM (SELECT victor AS src, loser AS dst FROM wins UNION SELECT loser, victor FROM wins)),
reached(name, origin) AS (
  SELECT name, name FROM players WHERE name NOT IN (SELECT dst FROM links WHERE src < dst)
  UNION
  SELECT dst, origin FROM reached JOIN links ON src = name WHERE origin < dst
)
SELECT name, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS members
FROM reached GROUP BY name
