WITH RECURSIVE
used AS (
  FROM (
    SELECT site, 1 AS revision, true AS is_archived, game_id AS serial, event, white, black, result FROM raw_games
    UNION ALL
    SELECT site, revision, false, delivery_id, event, white, black, result FROM game_feed
  )
  WHERE site IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site ORDER BY revision DESC, is_archived DESC, serial DESC) = 1
),
nodes AS (
  SELECT 0 AS part, name, 1 AS restart, 5 AS iterations
  FROM (SELECT white AS name FROM used UNION SELECT black FROM used) WHERE name IS NOT NULL
),
beats AS (
  SELECT 0 AS part, if(result = '1-0', white, black) AS victor, if(result = '1-0', black, white) AS loser,
    1e0 AS weight
  FROM used
  WHERE white IS NOT NULL AND black IS NOT NULL AND result IN ('1-0', '0-1')
    AND split_part(substr(event, 7), ' ', 1) IN ('Classical', 'Bullet', 'Blitz', 'Rapid')
),
${pagerank}
SELECT name, innerPRgraph, outerPRgraph FROM scores
