${movetexts},
tokens AS (
  SELECT first_line, place, token, ltrim(token, '0123456789.') AS stripped,
    regexp_matches(stripped, '^[A-Za-z]') AS is_move,
    regexp_extract(token, '(?s)^\{.*?\[%clk (\d{1,3}):(\d\d):(\d\d)\]', ['h', 'm', 's']) AS clock,
    3600 * TRY_CAST(clock['h'] AS INT) + 60 * TRY_CAST(clock['m'] AS INT) + TRY_CAST(clock['s'] AS INT) AS seconds
  FROM (
    SELECT first_line, generate_subscripts(list, 1) AS place, unnest(list) AS token
    FROM (SELECT first_line, regexp_extract_all(movetext, '\{[^}]*\}?|[^ {]+') AS list FROM movetexts)
  )
),
plies AS (
  SELECT first_line AS line_id, CAST(ply AS INTEGER) AS ply, rtrim(min_by(stripped, place), '!?') AS move,
    regexp_extract(min_by(stripped, place), '[!?]*$') AS annotation, min_by(seconds, place) AS clock_seconds
  FROM (SELECT *, count(*) FILTER (is_move) OVER (PARTITION BY first_line ORDER BY place) AS ply FROM tokens)
  WHERE ply > 0 GROUP BY first_line, ply
)
