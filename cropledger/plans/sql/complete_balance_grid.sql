, areas_p AS (SELECT DISTINCT area_code FROM qcl_production),
items_a AS (SELECT DISTINCT item_code FROM scl),
labels AS (SELECT unnest(['Opening stocks', 'Production', 'Export', 'Import', 'Stock Variation', 'Food', 'Feed',
  'Seed', 'Processed', 'Other uses', 'Tourist consumption', 'Loss', 'Residuals']) AS element)
SELECT a.area_code, i.item_code, y.year, l.element, s.value
FROM areas_p a, items_a i, range(2014, 2019) y(year), labels l
LEFT JOIN scl s ON s.area_code = a.area_code AND s.item_code = i.item_code AND s.year = y.year AND s.element = l.element
