WITH ${first_reports},
plays AS (SELECT site, started_at, white AS name FROM reports UNION SELECT site, started_at, black FROM reports),
spaced AS (
  SELECT *, started_at - lag(started_at) OVER (PARTITION BY name ORDER BY started_at) AS pause
  FROM plays WHERE name IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECONDS) OVER (PARTITION BY name ORDER BY started_at) AS sitting
  FROM spaced
)
SELECT name, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS games
FROM numbered GROUP BY name, sitting
