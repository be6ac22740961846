WITH ${games},
counts AS (
  SELECT category, (white_rating + black_rating) // 400 * 200 AS band, eco, count(*) AS games
  FROM games WHERE is_standard AND band IS NOT NULL AND regexp_full_match(eco, '[A-E][0-9]{2}') GROUP BY ALL
)
SELECT category, band,
  CAST(row_number() OVER (PARTITION BY category, band ORDER BY games DESC, eco) AS INTEGER) AS place,
  eco, games, games / sum(games) OVER (PARTITION BY category, band) AS share
FROM counts QUALIFY place <= 5
