WITH ${archive}, ${published}
FROM published
