${archive},
movetexts AS (
  SELECT first_line, string_agg(line, ' ' ORDER BY line_id) AS movetext
  FROM game_lines WHERE section = 1 AND line <> '' GROUP BY ALL
)
