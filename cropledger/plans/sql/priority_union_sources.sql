, fbs AS (SELECT * FROM panel WHERE domain_code = 'FBS')
SELECT area_code, item_code, element, year, value, 'FBS' AS source FROM fbs
UNION ALL
SELECT area_code, item_code, element, year, value * 1.0, 'FBSH' FROM panel
WHERE domain_code = 'FBSH' AND item_code NOT IN (SELECT item_code FROM fbs)
