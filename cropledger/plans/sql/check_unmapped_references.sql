, names AS (SELECT DISTINCT trim(country_name) AS n FROM region_map),
codes AS (
  SELECT target_code AS code FROM process_steps WHERE action <> 'pool' AND target_code IS NOT NULL
  UNION SELECT input_code FROM process_steps WHERE input_code IS NOT NULL
)
SELECT 'area' AS kind, a.area_code AS code, a.area AS name FROM folded_areas a
WHERE a.area_code NOT IN (SELECT area_code FROM group_codes) AND trim(a.folded) NOT IN (SELECT n FROM names)
UNION ALL
SELECT 'item', c.code, (SELECT max(item) FROM commodities m WHERE m.item_code = c.code)
FROM codes c WHERE c.code NOT IN (SELECT item_code FROM panel WHERE domain_code IN ('SCL', 'QCL'))
