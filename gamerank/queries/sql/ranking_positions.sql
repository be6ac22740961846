WITH RECURSIVE ${default_ranking}
SELECT name, outerPRgraph / innerPRgraph AS dominance,
  rank() OVER (ORDER BY round(dominance, 6) DESC) AS place,
  100 * cume_dist() OVER (ORDER BY round(dominance, 6)) AS percentile
FROM scores
