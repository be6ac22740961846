WITH ${games}
SELECT game_id, month, started_at, category, white, black, winner, white_rating, black_rating,
  TRY_CAST(regexp_extract(time_control, '^([0-9]{1,6})\+([0-9]{1,6})$', 1) AS INTEGER) AS base_seconds,
  TRY_CAST(regexp_extract(time_control, '^([0-9]{1,6})\+([0-9]{1,6})$', 2) AS INTEGER) AS increment_seconds
FROM games
