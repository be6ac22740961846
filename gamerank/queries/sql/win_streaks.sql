WITH ${games},
numbered AS (
  SELECT name, points, started_at,
    row_number() OVER (PARTITION BY name ORDER BY started_at, game_id, is_black) AS seat_no,
    count(*) OVER (PARTITION BY name) AS games
  FROM seats WHERE result IS NOT NULL AND started_at IS NOT NULL
),
streaks AS (
  SELECT name, count(*) AS wins, min(started_at) AS began, max(seat_no) AS last_seat
  FROM (
    SELECT *, seat_no - row_number() OVER (PARTITION BY name ORDER BY seat_no) AS streak
    FROM numbered WHERE points = 1
  )
  GROUP BY name, streak
)
SELECT name, games, coalesce(max(wins), 0) AS longest_streak,
  first(began ORDER BY wins DESC, last_seat) AS streak_start,
  coalesce(max(wins) FILTER (last_seat = games), 0) AS current_streak
FROM (SELECT DISTINCT name, games FROM numbered) LEFT JOIN streaks USING (name) GROUP BY name, games
