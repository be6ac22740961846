WITH RECURSIVE ${games},
links AS (SELECT DISTINCT victor, loser FROM wins),
champion AS (
  SELECT players.name FROM players LEFT JOIN wins ON victor = players.name
  GROUP BY players.name ORDER BY count(victor) DESC, players.name LIMIT 1
),
found(name, distance, via) USING KEY (name) AS (
  SELECT name, 0, CAST(NULL AS VARCHAR) FROM champion
  UNION ALL
  SELECT victor, min(distance) + 1, min(name)
  FROM found JOIN links ON loser = name
  WHERE victor NOT IN (SELECT name FROM recurring.found)
  GROUP BY victor
)
FROM players LEFT JOIN found USING (name)
