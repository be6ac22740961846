ids AS (
  SELECT name,
    CAST(CAST(CAST('0x' || substr(md5(name), 17, 16) AS UBIGINT) % 4611686018427387904 AS HUGEINT)
      - 9223372036854775808 AS BIGINT) AS id
  FROM players
)
