WITH ${games},
played AS (FROM seats WHERE contains(event, ' tournament ') AND name <> opponent AND result IS NOT NULL),
totals AS (SELECT event, name AS opponent, sum(points) AS total FROM played GROUP BY ALL),
entrants AS (
  SELECT event, name, count(*) AS games, sum(points) AS points, sum(total) AS opponent_points
  FROM played JOIN totals USING (event, opponent) GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY event ORDER BY points DESC, opponent_points DESC) AS INTEGER) AS place
FROM entrants
