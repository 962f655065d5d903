, g AS (SELECT item_code, year, element, value FROM panel WHERE domain_code = 'TCL' AND element IN ('Export', 'Import')),
b AS (SELECT item_code, year, element, value FROM gross),
items AS (SELECT DISTINCT item_code FROM g INTERSECT SELECT DISTINCT item_code FROM b),
gs AS (SELECT item_code, year, element, sum(value) AS gross FROM g WHERE item_code IN (SELECT item_code FROM items) GROUP BY ALL),
bs AS (SELECT item_code, year, element, sum(value) AS bilateral FROM b WHERE item_code IN (SELECT item_code FROM items) GROUP BY ALL)
SELECT item_code, year, element, gross, bilateral, gross - bilateral AS diff
FROM gs FULL JOIN bs USING (item_code, year, element)
