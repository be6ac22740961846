WITH ${games}
SELECT name,
  count(*) FILTER (is_edge AND points = 1) AS out_degree,
  count(*) FILTER (is_edge AND points = 0) AS in_degree,
  count(DISTINCT opponent) FILTER (is_edge AND opponent <> name) AS opponents
FROM (SELECT *, category = 'Blitz' AND opponent IS NOT NULL AND winner <> 'D' AS is_edge FROM seats)
GROUP BY name
