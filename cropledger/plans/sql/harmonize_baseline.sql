, b AS (SELECT * FROM model_baseline WHERE grossexp_mt IS NOT NULL AND grossimp_mt IS NOT NULL)
SELECT region_id, sector, year, 'Production' AS element, prod_mt AS value FROM b
UNION ALL SELECT region_id, sector, year, 'Food', food_mt FROM b
UNION ALL SELECT region_id, sector, year, 'Feed', feed_mt FROM b
UNION ALL SELECT region_id, sector, year, 'Other uses',
  CASE WHEN biofuels_mt IS NULL AND otheruses_mt IS NULL THEN NULL
       ELSE coalesce(biofuels_mt, 0) + coalesce(otheruses_mt, 0) END FROM b
UNION ALL SELECT region_id, sector, year, 'Export', grossexp_mt FROM b
UNION ALL SELECT region_id, sector, year, 'Import', grossimp_mt FROM b
