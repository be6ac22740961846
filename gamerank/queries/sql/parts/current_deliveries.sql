delivered AS (
  FROM game_feed QUALIFY row_number() OVER (PARTITION BY site ORDER BY revision DESC, delivery_id DESC) = 1
)
