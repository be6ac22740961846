SELECT time_control, count(*) AS games,
  count(*) FILTER (ending = 'normal') AS normal,
  count(*) FILTER (ending = 'time forfeit') AS time_forfeit,
  count(*) FILTER (ending = 'abandoned') AS abandoned,
  count(*) FILTER (ending = 'rules infraction') AS rules_infraction,
  games - normal - time_forfeit - abandoned - rules_infraction AS other,
  time_forfeit / games AS forfeit_share
FROM (
  SELECT *, CASE WHEN regexp_full_match(termination, '[A-Za-z ]*') THEN lower(termination) END AS ending
  FROM raw_games
)
WHERE time_control IS NOT NULL GROUP BY time_control
