, pairs AS (
  SELECT exporter_code, importer_code, item_code, year,
    sum(value) FILTER (WHERE measure = 'quantity') AS quantity, sum(value) FILTER (WHERE measure = 'value') AS value
  FROM flows GROUP BY ALL
)
SELECT x.region_id AS exporter_region_id, m.region_id AS importer_region_id, item_code, year,
  sum(quantity) AS quantity, sum(value) AS value,
  count(*) FILTER (WHERE quantity > 0 OR value > 0) AS n_pairs,
  coalesce(x.region_id = m.region_id, false) AS internal
FROM pairs
LEFT JOIN area_regions x ON x.area_code = exporter_code
LEFT JOIN area_regions m ON m.area_code = importer_code
GROUP BY ALL
