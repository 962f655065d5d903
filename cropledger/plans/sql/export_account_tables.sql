, listed AS (
  SELECT item_code, arg_min(item, row_no) AS item, first(sector ORDER BY row_no) AS sector FROM commodities GROUP BY ALL
),
sorted AS (
  SELECT p.*, i.item,
    (CASE WHEN sector IN ('Beef', 'Dairy', 'Pork', 'Poultry', 'Sheep and goat', 'Other meat') THEN 'animals_' ELSE 'crops_' END) || lower(element) AS dataset
  FROM scl p JOIN listed i USING (item_code)
  WHERE sector IS NOT NULL AND year BETWEEN 2010 AND 2020 AND value IS NOT NULL
)
SELECT dataset, s.area_code, trim(a.folded) AS area, item_code, item,
  max(value) FILTER (WHERE year = 2010) AS y2010, max(value) FILTER (WHERE year = 2011) AS y2011,
  max(value) FILTER (WHERE year = 2012) AS y2012, max(value) FILTER (WHERE year = 2013) AS y2013,
  max(value) FILTER (WHERE year = 2014) AS y2014, max(value) FILTER (WHERE year = 2015) AS y2015,
  max(value) FILTER (WHERE year = 2016) AS y2016, max(value) FILTER (WHERE year = 2017) AS y2017,
  max(value) FILTER (WHERE year = 2018) AS y2018, max(value) FILTER (WHERE year = 2019) AS y2019,
  max(value) FILTER (WHERE year = 2020) AS y2020
FROM sorted s LEFT JOIN folded_areas a ON a.area_code = s.area_code
WHERE dataset IN ('crops_food', 'crops_feed', 'crops_export', 'crops_import',
                  'animals_food', 'animals_export', 'animals_import', 'animals_production')
GROUP BY ALL
