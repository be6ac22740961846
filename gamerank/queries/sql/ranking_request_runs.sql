WITH RECURSIVE ${games},
runs AS (
  SELECT min(request_id) AS part, TRY_CAST(iterations AS INTEGER) AS steps, on_event
  FROM ranking_requests
  WHERE on_event IS NOT NULL AND regexp_full_match(iterations, '[0-9]{1,9}') AND steps >= 1
  GROUP BY ALL
),
nodes AS (SELECT part, name, 1 AS restart, steps AS iterations FROM players, runs),
beats AS (
  SELECT part, victor, loser, 1e0 AS weight
  FROM decisive JOIN runs ON starts_with(category, on_event) OR (on_event = 'ALL_GAMES' AND is_standard)
),
${pagerank}
SELECT steps AS iterations, on_event, name, innerPRgraph, outerPRgraph FROM scores JOIN runs USING (part)
