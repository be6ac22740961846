WITH RECURSIVE ${default_ranking},
rated AS (
  FROM scores JOIN (SELECT name, avg(rating) AS rating FROM seats WHERE rating IS NOT NULL GROUP BY name) USING (name)
),
measures AS (
  SELECT 'inner' AS measure, count(*) AS players, corr(rating, round(ln(innerPRgraph), 12)) AS pearson FROM rated
  UNION ALL SELECT 'outer', count(*), corr(rating, round(ln(outerPRgraph), 12)) FROM rated
  UNION ALL SELECT 'ratio', count(*), corr(rating, round(ln(outerPRgraph / innerPRgraph), 12)) FROM rated
)
SELECT measure, players, CASE WHEN isfinite(pearson) THEN pearson END AS correlation FROM measures
