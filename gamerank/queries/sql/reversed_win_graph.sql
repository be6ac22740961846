WITH ${games}
SELECT loser, victor AS winner, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY loser) AS share
FROM wins GROUP BY loser, victor
