SELECT r.region_id, r.region, p.item_code, p.year,
  CASE WHEN count(p.value) = count(*) THEN sum(p.value) END AS production
FROM qcl_production p LEFT JOIN area_regions r USING (area_code)
GROUP BY r.region_id, r.region, p.item_code, p.year
