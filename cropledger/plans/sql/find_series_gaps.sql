, present AS (
  SELECT DISTINCT area_code, item_code, element, year FROM panel
  WHERE domain_code = 'QCL' AND value IS NOT NULL AND year BETWEEN 1973 AND 2018
),
series AS (SELECT DISTINCT area_code, item_code, element FROM present)
SELECT s.area_code, s.item_code, s.element, y.year
FROM series s, range(1973, 2019) y(year)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.area_code = s.area_code AND p.item_code = s.item_code
                  AND p.element = s.element AND p.year = y.year)
