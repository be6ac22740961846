WITH RECURSIVE ${default_ranking}
SELECT name, innerPRgraph, outerPRgraph FROM scores
