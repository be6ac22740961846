WITH ${movetexts},
played AS (
  SELECT first_line, regexp_replace(movetext, '\{[^}]*\}?', ' ', 'g') AS text,
    [rtrim(t, '!?') FOR t IN string_split(text, ' ') IF regexp_matches(t, '^[A-Za-z]')] AS tokens
  FROM movetexts
)
SELECT array_to_string(tokens[1:n], ' ') AS moves, CAST(n AS INTEGER) AS depth, count(*) AS games,
  count(*) FILTER (result = '1-0') AS white_wins,
  count(*) FILTER (result = '0-1') AS black_wins,
  count(*) FILTER (result NOT IN ('1-0', '0-1')) AS draws
FROM played JOIN parsed USING (first_line) JOIN range(1, 9) AS depths(n) ON n <= len(tokens)
WHERE result IS NOT NULL GROUP BY 1, 2
