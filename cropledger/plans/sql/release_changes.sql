, rel AS (SELECT max(release) AS r1 FROM valid_facts),
rel0 AS (SELECT max(release) AS r0 FROM valid_facts WHERE release < (SELECT r1 FROM rel)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain_code, area_code, item_code, element_code, year
    ORDER BY release DESC NULLS LAST, loaded_at DESC NULLS LAST, value DESC NULLS LAST,
             unit DESC NULLS LAST, flag DESC NULLS LAST) AS rn
  FROM valid_facts WHERE release <= (SELECT r0 FROM rel0)
),
old AS (SELECT * FROM ranked WHERE rn = 1),
new AS (SELECT * FROM current_facts)
SELECT n.domain_code, n.area_code, n.item_code, n.element_code, n.year,
  CASE WHEN o.domain_code IS NULL THEN 'added' ELSE 'changed' END AS change,
  o.value AS old_value, n.value AS new_value
FROM new n LEFT JOIN old o USING (domain_code, area_code, item_code, element_code, year)
WHERE o.domain_code IS NULL OR n.value IS DISTINCT FROM o.value OR n.unit IS DISTINCT FROM o.unit
   OR n.flag IS DISTINCT FROM o.flag
