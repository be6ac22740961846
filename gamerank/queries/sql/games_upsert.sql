WITH ${current_deliveries},
archived AS (
  FROM raw_games WHERE site IS NOT NULL QUALIFY row_number() OVER (PARTITION BY site ORDER BY game_id DESC) = 1
)
SELECT site, 'kept' AS action, 1 AS revision, * EXCLUDE (game_id, site)
FROM archived WHERE site NOT IN (SELECT site FROM delivered WHERE revision > 1)
UNION ALL
SELECT site, 'updated', revision, * EXCLUDE (delivery_id, received_at, site, revision)
FROM delivered WHERE revision > 1 AND site IN (SELECT site FROM archived)
UNION ALL
SELECT site, 'inserted', revision, * EXCLUDE (delivery_id, received_at, site, revision)
FROM delivered WHERE site NOT IN (SELECT site FROM archived)
