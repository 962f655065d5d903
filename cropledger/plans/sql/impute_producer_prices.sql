, pr AS (
  SELECT area_code, item_code, year,
    max(CASE WHEN element = 'Producer Price (USD/tonne)' THEN value END) AS price,
    max(CASE WHEN element = 'Producer Price Index (2014-2016 = 100)' THEN value END) AS idx
  FROM panel WHERE domain_code = 'PP'
    AND element IN ('Producer Price (USD/tonne)', 'Producer Price Index (2014-2016 = 100)')
  GROUP BY area_code, item_code, year
),
base AS (
  SELECT area_code, item_code, arg_max(price, year) FILTER (WHERE price IS NOT NULL) AS bp,
    arg_max(idx, year) FILTER (WHERE price IS NOT NULL) AS bi
  FROM pr GROUP BY area_code, item_code
)
SELECT area_code, item_code, year,
  coalesce(price, CASE WHEN idx IS NOT NULL AND bi IS NOT NULL AND bi <> 0 THEN bp * idx / bi END) AS price,
  price IS NULL AND idx IS NOT NULL AND bi IS NOT NULL AND bi <> 0 AND bp IS NOT NULL AS imputed
FROM pr LEFT JOIN base USING (area_code, item_code)
