, loaded AS (
  SELECT domain_code AS dataset_code, loaded_at FROM domain_facts
  UNION ALL SELECT 'TM', loaded_at FROM trade_matrix
),
per AS (SELECT dataset_code, count(*) AS n, max(loaded_at) AS last_loaded FROM loaded GROUP BY dataset_code)
SELECT c.dataset_code, c.date_update, coalesce(p.n, 0)::BIGINT AS rows, p.last_loaded,
  coalesce(p.last_loaded IS NULL OR c.date_update > CAST(p.last_loaded AS DATE), false) AS stale
FROM catalog c LEFT JOIN per p USING (dataset_code)
