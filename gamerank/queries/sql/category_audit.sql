WITH ${games}
SELECT coalesce(category, '') AS category, count(*) AS games,
  count(*) FILTER (NOT is_complete) AS incomplete,
  count(*) FILTER (winner = 'D' AND result <> '1/2-1/2') AS false_draws,
  count(*) FILTER (is_standard AND is_complete) AS published,
  count(*) FILTER (game_id IN (SELECT game_id FROM wins)) AS edges
FROM (
  SELECT *, event || white || black || result || utc_date || utc_time || white_elo || black_elo
    || eco || opening || time_control || termination IS NOT NULL AS is_complete
  FROM games
)
GROUP BY 1
