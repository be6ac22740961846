WITH ${games},
links AS (
  SELECT name AS src, opponent AS dst, avg(points) > 0.5 AS leads
  FROM seats WHERE is_standard AND winner <> 'D' AND name <> opponent GROUP BY ALL
),
corners AS (
  SELECT ab.src AS name, count(*) // 2 AS closed, count(*) FILTER (ab.leads AND bc.leads AND ca.leads) AS circling
  FROM links AS ab JOIN links AS bc ON bc.src = ab.dst JOIN links AS ca ON ca.src = bc.dst AND ca.dst = ab.src
  GROUP BY ALL
)
SELECT name, coalesce(met, 0) AS opponents, coalesce(closed, 0) AS triangles, coalesce(circling, 0) AS circles,
  if(opponents < 2, 0, triangles / (opponents * (opponents - 1) / 2)) AS clustering
FROM players
LEFT JOIN (SELECT src AS name, count(*) AS met FROM links GROUP BY ALL) USING (name)
LEFT JOIN corners USING (name)
