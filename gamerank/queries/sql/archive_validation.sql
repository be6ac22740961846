WITH ${archive},
needed AS (
  FROM unnest(['Event', 'White', 'Black', 'Result', 'UTCDate', 'UTCTime', 'WhiteElo', 'BlackElo', 'ECO',
    'Opening', 'TimeControl', 'Termination']) WITH ORDINALITY AS needed(wanted, place)
),
counted AS (
  SELECT first_line, file_name, wanted, place,
    count(*) FILTER (tag = wanted) AS given, count(*) FILTER (tag = '') AS malformed
  FROM game_lines, needed WHERE section = 0 GROUP BY ALL
)
SELECT first_line AS line_id, file_name,
  coalesce(string_agg(wanted, ',' ORDER BY place) FILTER (given = 0), '') AS missing_tags,
  coalesce(string_agg(wanted, ',' ORDER BY place) FILTER (given > 1), '') AS repeated_tags,
  max(malformed) AS malformed_lines
FROM counted GROUP BY first_line, file_name HAVING bool_or(given <> 1 OR malformed > 0)
