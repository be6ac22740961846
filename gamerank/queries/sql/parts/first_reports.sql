reports AS (
  SELECT *, split_part(substr(event, 7), ' ', 1) AS category,
    try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS started_at
  FROM game_feed
  WHERE revision = 1 AND started_at IS NOT NULL
    AND regexp_full_match(utc_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND utc_date NOT LIKE '0000%'
    AND regexp_full_match(utc_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
