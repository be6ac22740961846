WITH ${movetexts}
SELECT first_line AS line_id, file_name, result,
  string_split(rtrim(regexp_replace(movetext, '\{[^}]*\}?', ' ', 'g'), ' '), ' ')[-1] AS moves_result
FROM parsed JOIN movetexts USING (first_line)
WHERE moves_result IN ('1-0', '0-1', '1/2-1/2', '*') AND moves_result <> result
