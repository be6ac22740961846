WITH ${tokens},
coded AS (SELECT first_line AS line_id, if(regexp_full_match(eco, '[A-E]\d\d'), eco, NULL) AS code FROM parsed),
beginnings AS MATERIALIZED (
  SELECT line_id, code, ply, string_agg(move, ' ') OVER (PARTITION BY line_id ORDER BY ply) AS moves
  FROM plies JOIN coded USING (line_id)
),
votes AS (SELECT moves, code AS eco, count(*) AS games FROM beginnings WHERE code IS NOT NULL GROUP BY ALL),
best AS (
  SELECT line_id, ply, eco FROM beginnings JOIN votes USING (moves) WHERE code IS NULL
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ply DESC, games DESC, eco) = 1
)
SELECT line_id, coalesce(ply, 0) AS depth, eco FROM coded LEFT JOIN best USING (line_id) WHERE code IS NULL
