, pr AS (
  SELECT area_code, item_code, year,
    max(CASE WHEN element = 'Producer Price (USD/tonne)' THEN value END) AS price,
    max(CASE WHEN element = 'Producer Price Index (2014-2016 = 100)' THEN value END) AS idx
  FROM panel WHERE domain_code = 'PP' GROUP BY ALL
),
base AS (
  SELECT area_code, item_code, arg_max(price, year) FILTER (WHERE price IS NOT NULL) AS bp,
    arg_max(idx, year) FILTER (WHERE price IS NOT NULL) AS bi
  FROM pr GROUP BY ALL
),
filled AS (
  SELECT area_code, item_code, year, coalesce(price, bp * idx / nullif(bi, 0)) AS price, price IS NULL AS imputed
  FROM pr LEFT JOIN base USING (area_code, item_code)
),
pd AS (SELECT area_code, year, max(value) AS value FROM panel WHERE domain_code = 'PD' GROUP BY ALL),
indexed AS (
  SELECT p.area_code, p.year, round_even(100 * p.value / nullif(b.value, 0), 2) AS deflator
  FROM pd p JOIN pd b ON b.area_code = p.area_code AND b.year = 2015
)
SELECT area_code, item_code, year, price, imputed, deflator, price * 100 / nullif(deflator, 0) AS real_price
FROM filled LEFT JOIN indexed USING (area_code, year)
WHERE price IS NOT NULL
