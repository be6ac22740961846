WITH counts AS (
  SELECT column_name, value, count(*) AS n
  FROM raw_games UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (game_id))))
  GROUP BY ALL
)
SELECT column_name,
  CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_rows,
  CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_rows,
  CAST(coalesce(sum(n) FILTER (contains(value, '?')), 0) AS BIGINT) AS placeholder_rows,
  count(value) AS distinct_values,
  max(length(value)) AS longest_value,
  first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
  coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (DESCRIBE SELECT * EXCLUDE (game_id) FROM raw_games) LEFT JOIN counts USING (column_name)
GROUP BY column_name
