${games},
nodes AS (SELECT 0 AS part, name, 1 AS restart, 5 AS iterations FROM players),
beats AS (SELECT 0 AS part, victor, loser, 1e0 AS weight FROM wins),
${pagerank}
