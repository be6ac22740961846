-- Needs nodes(part, name, restart, iterations) and beats(part, victor, loser, weight).
arcs AS (
  SELECT part, direction, src, dst, weight / sum(weight) OVER (PARTITION BY part, direction, src) AS share
  FROM (
    SELECT part, 'inner' AS direction, victor AS src, loser AS dst, weight FROM beats
    UNION ALL
    SELECT part, 'outer', loser, victor, weight FROM beats
  )
),
walk AS (
  SELECT 0 AS step, part, direction, name, restart, iterations, CAST(restart AS DOUBLE) AS score
  FROM nodes, (VALUES ('inner'), ('outer')) AS directions(direction)
  UNION ALL
  SELECT v.step + 1, v.part, v.direction, v.name, v.restart, v.iterations,
    15e-2 * v.restart + 85e-2 * coalesce(received.inflow, 0)
  FROM walk AS v
  LEFT JOIN (
    SELECT arcs.part, arcs.direction, arcs.dst, sum(u.score * arcs.share) AS inflow
    FROM arcs JOIN walk AS u ON u.part = arcs.part AND u.direction = arcs.direction AND u.name = arcs.src
    GROUP BY ALL
  ) AS received ON received.part = v.part AND received.direction = v.direction AND received.dst = v.name
  WHERE v.step < v.iterations
),
scaled AS (
  SELECT * REPLACE (coalesce(score / nullif(avg(score) OVER (PARTITION BY step, part, direction), 0), 0) AS score)
  FROM walk
),
scores AS (
  SELECT part, name,
    max(score) FILTER (direction = 'inner') AS innerPRgraph,
    max(score) FILTER (direction = 'outer') AS outerPRgraph
  FROM scaled WHERE step = iterations GROUP BY ALL
)
