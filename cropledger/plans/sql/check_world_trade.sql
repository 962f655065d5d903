SELECT item_code, year, sum(import) AS world_import, sum(export) AS world_export,
  sum(import) - sum(export) AS difference
FROM adjusted GROUP BY item_code, year HAVING abs(sum(import) - sum(export)) > 1e-4
