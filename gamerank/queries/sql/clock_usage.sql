WITH ${tokens},
numbered AS (
  SELECT first_line, seconds,
    last_value(TRY_CAST(regexp_extract(token, '^(\d{1,4})\.', 1) AS INTEGER) IGNORE NULLS)
      OVER (PARTITION BY first_line ORDER BY place) AS move_no
  FROM tokens
)
SELECT time_control, move_no, count(*) AS readings, avg(seconds) AS mean_seconds_left,
  avg(CAST(10 * seconds < CAST(split_part(time_control, '+', 1) AS INTEGER) AS INTEGER)) AS short_share
FROM parsed JOIN numbered USING (first_line)
WHERE regexp_full_match(time_control, '\d{1,6}\+\d{1,6}') AND seconds IS NOT NULL AND move_no IS NOT NULL
GROUP BY ALL
