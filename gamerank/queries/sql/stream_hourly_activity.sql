WITH ${first_reports}
SELECT hour_start, category, count(*) AS games,
  count(*) FILTER (first_received - epoch_us(hour_start) > 7200000000) AS late_games
FROM (
  SELECT date_trunc('hour', started_at) AS hour_start, category, site, min(epoch_us(received_at)) AS first_received
  FROM reports WHERE category IN ('Classical', 'Bullet', 'Blitz', 'Rapid') GROUP BY ALL
)
GROUP BY hour_start, category
