marked AS (
  SELECT *,
    max(line_id) FILTER (starts_with(line, '[Event ')) OVER (PARTITION BY file_name ORDER BY line_id) AS first_line
  FROM pgn_lines
),
game_lines AS (
  SELECT *,
    count(*) FILTER (line = '') OVER (PARTITION BY first_line ORDER BY line_id) AS section,
    regexp_extract(line, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]$', 1) AS tag,
    regexp_extract(line, '(?s)^\[([A-Za-z0-9_]+) "(.*)"\]$', 2) AS value
  FROM marked WHERE first_line IS NOT NULL
),
parsed AS (
  SELECT first_line, file_name,
    min_by(value, line_id) FILTER (tag = 'Event') AS event,
    min_by(value, line_id) FILTER (tag = 'White') AS white,
    min_by(value, line_id) FILTER (tag = 'Black') AS black,
    min_by(value, line_id) FILTER (tag = 'Result') AS result,
    min_by(value, line_id) FILTER (tag = 'UTCDate') AS utc_date,
    min_by(value, line_id) FILTER (tag = 'UTCTime') AS utc_time,
    min_by(value, line_id) FILTER (tag = 'WhiteElo') AS white_elo,
    min_by(value, line_id) FILTER (tag = 'BlackElo') AS black_elo,
    min_by(value, line_id) FILTER (tag = 'ECO') AS eco,
    min_by(value, line_id) FILTER (tag = 'Opening') AS opening,
    min_by(value, line_id) FILTER (tag = 'TimeControl') AS time_control,
    min_by(value, line_id) FILTER (tag = 'Termination') AS termination
  FROM game_lines WHERE section = 0 GROUP BY ALL
)
