WITH RECURSIVE ${default_ranking}
SELECT game_id, white, black, result, w.outerPRgraph AS white_score, b.outerPRgraph AS black_score
FROM games LEFT JOIN scores AS w ON w.name = white LEFT JOIN scores AS b ON b.name = black
