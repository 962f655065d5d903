, a AS (SELECT DISTINCT item_code FROM scl),
b AS (SELECT DISTINCT item_code FROM flows),
p AS (SELECT DISTINCT item_code FROM qcl_production),
c AS (SELECT DISTINCT cake_code AS item_code FROM coproduct_pairs),
s AS (SELECT DISTINCT item_code FROM panel WHERE domain_code = 'QCL' AND element = 'Stocks'),
items AS (SELECT item_code FROM a UNION SELECT item_code FROM b UNION SELECT item_code FROM p
          UNION SELECT item_code FROM c UNION SELECT item_code FROM s),
flags AS (
  SELECT i.item_code, i.item_code IN (SELECT item_code FROM a) AS ia, i.item_code IN (SELECT item_code FROM b) AS ib,
    i.item_code IN (SELECT item_code FROM p) AS ip, i.item_code IN (SELECT item_code FROM c) AS ic,
    i.item_code IN (SELECT item_code FROM s) AS is_
  FROM items i
)
SELECT item_code, tier FROM (
  SELECT item_code, CASE WHEN ic THEN 5 WHEN ia AND ib AND ip THEN 1 WHEN ia AND ib AND NOT ip THEN 2
    WHEN ia AND ip AND NOT ib THEN 3 WHEN ia AND NOT ib AND NOT ip THEN 4
    WHEN ip AND NOT ia AND NOT is_ THEN 6 END AS tier
  FROM flags)
WHERE tier IS NOT NULL
