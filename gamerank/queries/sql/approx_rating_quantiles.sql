WITH ${games},
sorted AS (
  SELECT month, category, count(*) AS ratings, list(rating ORDER BY rating) AS seen
  FROM sides WHERE is_standard AND month IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
)
SELECT month, category, ratings, seen[(10 * ratings + 99) // 100] AS p10, seen[(50 * ratings + 99) // 100] AS p50,
  seen[(90 * ratings + 99) // 100] AS p90, seen[(99 * ratings + 99) // 100] AS p99
FROM sorted
