, w AS (
  SELECT area_code, item_code, year,
    coalesce(max(CASE WHEN element = 'Opening stocks' THEN value END), 0) AS o,
    coalesce(max(CASE WHEN element = 'Production' THEN value END), 0) AS p,
    coalesce(max(CASE WHEN element = 'Import' THEN value END), 0) AS i,
    coalesce(max(CASE WHEN element = 'Export' THEN value END), 0) AS x,
    coalesce(max(CASE WHEN element = 'Stock Variation' THEN value END), 0) AS sv,
    coalesce(max(CASE WHEN element = 'Feed' THEN value END), 0)
      + coalesce(max(CASE WHEN element = 'Food' THEN value END), 0)
      + coalesce(max(CASE WHEN element = 'Loss' THEN value END), 0)
      + coalesce(max(CASE WHEN element = 'Processed' THEN value END), 0)
      + coalesce(max(CASE WHEN element = 'Seed' THEN value END), 0)
      + coalesce(max(CASE WHEN element = 'Other uses' THEN value END), 0) AS uses
  FROM scl GROUP BY area_code, item_code, year
)
SELECT area_code, item_code, year, o + p + i AS supply, x + uses + (o + sv) AS demand, o + sv AS closing_stocks,
  (o + p + i) - (x + uses + (o + sv)) AS residual
FROM w
