WITH RECURSIVE ${default_ranking},
defeats AS (
  SELECT victor, loser, count(*) AS wins, count(*) / sum(count(*)) OVER (PARTITION BY loser) AS loss_share
  FROM wins GROUP BY victor, loser
),
sources AS (
  SELECT victor, loser, wins,
    loss_share * outerPRgraph / sum(loss_share * outerPRgraph) OVER (PARTITION BY victor) AS share
  FROM defeats JOIN scores ON scores.name = loser
)
SELECT victor AS name,
  CAST(row_number() OVER (PARTITION BY victor ORDER BY round(share, 6) DESC, loser) AS INTEGER) AS place,
  loser AS beaten, wins, share
FROM sources QUALIFY place <= 3
