SELECT line_id, file_name, regexp_extract(line, '^\[([A-Za-z]+) ', 1) AS tag, line,
  tag IN ('Event', 'White', 'Black', 'Result') AS for_ranking
FROM pgn_lines
WHERE tag IN ('Event', 'White', 'Black', 'Result', 'UTCDate', 'UTCTime', 'WhiteElo', 'BlackElo', 'ECO',
  'Opening', 'TimeControl', 'Termination')
