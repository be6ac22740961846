WITH RECURSIVE ${games},
links AS (SELECT DISTINCT victor, loser FROM wins),
reaches(origin, name) AS (
  SELECT name, name FROM players
  UNION
  SELECT origin, loser FROM reaches JOIN links ON victor = name
),
grouped AS (
  SELECT there.name, min(there.origin) AS group_name, count(*) AS members
  FROM reaches AS there JOIN reaches AS back ON back.origin = there.name AND back.name = there.origin
  GROUP BY ALL
),
beaten AS (
  SELECT lost.group_name
  FROM links JOIN grouped AS won ON won.name = victor JOIN grouped AS lost ON lost.name = loser
  WHERE won.group_name <> lost.group_name
)
SELECT *, group_name NOT IN (FROM beaten) AS unbeaten FROM grouped
