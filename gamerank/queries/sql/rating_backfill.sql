WITH ${games},
timed AS (FROM seats WHERE is_standard AND started_at IS NOT NULL)
SELECT gap.game_id, gap.side, gap.name, known.rating, known.game_id AS from_game_id
FROM (FROM timed WHERE rating IS NULL) AS gap
LEFT JOIN (FROM timed WHERE rating IS NOT NULL) AS known
  ON known.name = gap.name AND known.category = gap.category AND known.started_at < gap.started_at
QUALIFY row_number() OVER (
  PARTITION BY gap.game_id, gap.side ORDER BY known.started_at DESC, known.game_id DESC, known.is_black DESC
) = 1
