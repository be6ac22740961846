WITH ${first_reports}
SELECT DISTINCT game.site, rematch.site AS rematch_site, game.white, game.black,
  date_diff('second', game.started_at, rematch.started_at) AS gap_seconds
FROM reports AS game JOIN reports AS rematch ON rematch.white = game.black AND rematch.black = game.white
WHERE game.white <> game.black AND game.site <> rematch.site AND gap_seconds BETWEEN 1 AND 900
