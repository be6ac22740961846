WITH RECURSIVE ${games},
nodes AS (
  SELECT DISTINCT 0 AS part, name, 1 AS restart, 5 AS iterations FROM seats WHERE play_date < DATE '2024-04-01'
),
beats AS (SELECT 0 AS part, victor, loser, 1e0 AS weight FROM wins WHERE play_date < DATE '2024-04-01'),
${pagerank},
later AS (
  SELECT category, round(won.outerPRgraph, 6) - round(lost.outerPRgraph, 6) AS margin
  FROM wins LEFT JOIN scores AS won ON won.name = victor LEFT JOIN scores AS lost ON lost.name = loser
  WHERE play_date >= DATE '2024-04-01'
)
SELECT category, count(*) AS games, count(*) FILTER (margin IS NULL) AS unranked,
  count(*) FILTER (margin > 0) AS correct, count(*) FILTER (margin < 0) AS wrong,
  count(*) FILTER (margin = 0) AS tied
FROM later GROUP BY category
