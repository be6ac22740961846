WITH ${games},
spaced AS (
  SELECT *, started_at - lag(started_at) OVER (PARTITION BY name ORDER BY started_at) AS pause
  FROM seats WHERE started_at IS NOT NULL
),
numbered AS (
  SELECT *,
    count(*) FILTER (pause IS NULL OR pause > INTERVAL 1800 SECONDS)
      OVER (PARTITION BY name ORDER BY started_at) AS session_no
  FROM spaced
)
SELECT name, session_no, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS games,
  count(*) FILTER (points = 1) AS wins
FROM numbered GROUP BY ALL
