WITH ${games},
counts AS (
  SELECT month, month_no, split_part(opening, ':', 1) AS family, count(*) AS games,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
  FROM games WHERE opening IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3
)
SELECT now.month, now.family, now.games, now.share,
  CASE WHEN now.month_no - 1 IN (SELECT month_no FROM counts) THEN coalesce(earlier.share, 0) END AS previous_share
FROM counts AS now LEFT JOIN counts AS earlier ON earlier.family = now.family AND earlier.month_no = now.month_no - 1
