WITH ${current_deliveries}
SELECT name, count(*) AS games, count(*) FILTER (result = winning) AS wins,
  count(*) FILTER (result NOT IN (winning, losing)) AS draws, count(*) FILTER (result = losing) AS losses
FROM (
  SELECT white AS name, result, '1-0' AS winning, '0-1' AS losing FROM delivered
  UNION ALL
  SELECT black, result, '0-1', '1-0' FROM delivered
)
WHERE name IS NOT NULL AND result IS NOT NULL GROUP BY name
