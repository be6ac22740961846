WITH parsed AS (FROM raw_games), ${published}
FROM published
