dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(utc_date, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND utc_date NOT LIKE '0000%'
      THEN CAST(try_strptime(utc_date, '%Y.%m.%d') AS DATE) END AS play_date
  FROM raw_games
),
games AS (
  SELECT *,
    CASE WHEN event IS NOT NULL THEN split_part(substr(event, 7), ' ', 1) END AS category,
    category IN ('Classical', 'Bullet', 'Blitz', 'Rapid') AS is_standard,
    CASE WHEN result = '1-0' THEN 'W' WHEN result = '0-1' THEN 'B' WHEN result IS NOT NULL THEN 'D' END AS winner,
    CASE winner WHEN 'W' THEN 1e0 WHEN 'B' THEN 0e0 WHEN 'D' THEN 5e-1 END AS white_points,
    strftime(play_date, '%Y-%m') AS month,
    year(play_date) * 12 + month(play_date) AS month_no,
    CASE WHEN regexp_full_match(utc_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      THEN play_date + TRY_CAST(utc_time AS TIME) END AS started_at,
    CASE WHEN regexp_full_match(white_elo, '[0-9]{1,4}') THEN TRY_CAST(white_elo AS INTEGER) END AS white_rating,
    CASE WHEN regexp_full_match(black_elo, '[0-9]{1,4}') THEN TRY_CAST(black_elo AS INTEGER) END AS black_rating
  FROM dated
),
sides AS (
  SELECT *, false AS is_black, 'white' AS side, white AS name, black AS opponent, white_points AS points,
    white_rating AS rating, black_rating AS opponent_rating
  FROM games
  UNION ALL
  SELECT *, true, 'black', black, white, 1 - white_points, black_rating, white_rating FROM games
),
seats AS (SELECT * FROM sides WHERE name IS NOT NULL),
players AS (SELECT DISTINCT name FROM seats),
decisive AS (
  SELECT *, name AS victor, opponent AS loser FROM seats WHERE points = 1 AND opponent IS NOT NULL
),
wins AS (SELECT * FROM decisive WHERE is_standard)
