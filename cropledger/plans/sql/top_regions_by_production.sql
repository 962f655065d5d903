, roll AS (
  SELECT r.region_id, p.item_code, CASE WHEN count(p.value) = count(*) THEN sum(p.value) END AS production
  FROM qcl_production p LEFT JOIN area_regions r USING (area_code) WHERE p.year = 2018
  GROUP BY r.region_id, r.region, p.item_code
)
SELECT item_code, rank, region_id, production FROM (
  SELECT item_code, CAST(row_number() OVER (PARTITION BY item_code ORDER BY production DESC, region_id) AS INTEGER) AS rank,
    region_id, production
  FROM roll WHERE production IS NOT NULL AND region_id IS NOT NULL)
WHERE rank <= 5
