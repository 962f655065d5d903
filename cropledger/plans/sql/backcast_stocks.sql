, w AS (
  SELECT area_code, item_code, year,
    coalesce(max(CASE WHEN element = 'Opening stocks' THEN value END), 0) AS o,
    coalesce(max(CASE WHEN element = 'Stock Variation' THEN value END), 0) AS sv
  FROM scl WHERE year BETWEEN 2014 AND 2018 GROUP BY area_code, item_code, year
),
b AS (
  SELECT *, max(year) OVER (PARTITION BY area_code, item_code) AS t FROM w
)
SELECT area_code, item_code, year,
  max(CASE WHEN year = t THEN o END) OVER (PARTITION BY area_code, item_code)
    - coalesce(sum(CASE WHEN year < t THEN sv ELSE 0 END) OVER (PARTITION BY area_code, item_code ORDER BY year DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS opening_stocks,
  max(CASE WHEN year = t THEN o END) OVER (PARTITION BY area_code, item_code)
    - coalesce(sum(CASE WHEN year < t THEN sv ELSE 0 END) OVER (PARTITION BY area_code, item_code ORDER BY year DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) + sv AS closing_stocks
FROM b
