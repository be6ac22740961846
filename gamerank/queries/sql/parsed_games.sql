WITH ${archive}
SELECT first_line AS line_id, * EXCLUDE (first_line) FROM parsed
