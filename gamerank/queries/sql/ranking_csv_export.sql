WITH RECURSIVE ${archive},
nodes AS (
  SELECT 0 AS part, name, 1 AS restart, 5 AS iterations
  FROM (SELECT white AS name FROM parsed UNION SELECT black FROM parsed) WHERE name IS NOT NULL
),
beats AS (
  SELECT 0 AS part, if(result = '1-0', white, black) AS victor, if(result = '1-0', black, white) AS loser,
    1e0 AS weight
  FROM parsed
  WHERE white IS NOT NULL AND black IS NOT NULL AND result IN ('1-0', '0-1')
    AND split_part(substr(event, 7), ' ', 1) IN ('Classical', 'Bullet', 'Blitz', 'Rapid')
),
${pagerank}
SELECT name, innerPRgraph, outerPRgraph FROM scores
