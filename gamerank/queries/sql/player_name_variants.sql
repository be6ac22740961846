WITH ${games},
counts AS (SELECT name, lower(nfc_normalize(trim(name, ' '))) AS folded, count(*) AS seats FROM seats GROUP BY ALL)
SELECT name, first_value(name) OVER (PARTITION BY folded ORDER BY seats DESC, name) AS main_name, seats,
  count(*) OVER (PARTITION BY folded) AS spellings
FROM counts QUALIFY spellings > 1
