WITH kept AS (
  SELECT max(game_id) AS game_id, count(*) AS copies,
    count(DISTINCT [event, white, black, result, utc_date, utc_time, white_elo, black_elo, eco, opening,
      time_control, termination]) > 1 AS conflicting
  FROM raw_games GROUP BY site, CASE WHEN site IS NULL THEN game_id END
)
SELECT game_id, site, raw_games.* EXCLUDE (game_id, site), copies, conflicting
FROM raw_games JOIN kept USING (game_id)
