-- Needs the twelve tag columns in parsed.
published AS (
  SELECT split_part(substr(event, 7), ' ', 1) AS "Event", white AS "WightName", black AS "BlackName",
    CASE result WHEN '1-0' THEN 'W' WHEN '0-1' THEN 'B' ELSE 'D' END AS "Winner",
    white_elo AS "WightRating", black_elo AS "BlackRating", eco AS "ECO", opening AS "Opening",
    time_control AS "time-control", utc_date AS "Date", utc_time AS "Time", termination AS "Termination"
  FROM parsed
  WHERE split_part(substr(event, 7), ' ', 1) IN ('Classical', 'Bullet', 'Blitz', 'Rapid')
    AND white || black || result || utc_date || utc_time || white_elo || black_elo
      || eco || opening || time_control || termination IS NOT NULL
)
