, f AS (SELECT area_code, item_code, year, element, value FROM panel WHERE domain_code = 'FBSH'),
pairs AS (SELECT DISTINCT area_code, year FROM f),
combos AS (SELECT DISTINCT item_code, element FROM f)
SELECT p.area_code, p.year, c.item_code, c.element, coalesce(f.value, 0) AS value
FROM pairs p CROSS JOIN combos c
LEFT JOIN f ON f.area_code = p.area_code AND f.year = p.year AND f.item_code = c.item_code AND f.element = c.element
