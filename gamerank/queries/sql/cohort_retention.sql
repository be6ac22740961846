WITH ${games},
cohorts AS (
  SELECT name, min(month) AS cohort, min(month_no) AS cohort_no,
    count(*) OVER (PARTITION BY min(month)) AS cohort_players
  FROM seats WHERE month IS NOT NULL GROUP BY name
)
SELECT cohort, CAST(month_no - cohort_no AS INTEGER) AS months_since, count(DISTINCT name) AS active_players,
  cohort_players, active_players / cohort_players AS retention
FROM seats JOIN cohorts USING (name) WHERE month IS NOT NULL GROUP BY cohort, months_since, cohort_players
