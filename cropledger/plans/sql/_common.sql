-- Shared steps: valid and current facts, the panel, current reports, reconciled flows, gross trade.
WITH
group_codes AS (SELECT DISTINCT group_code AS area_code FROM area_groups),
valid_facts AS (
  SELECT * FROM domain_facts
  WHERE domain_code IN (SELECT dataset_code FROM catalog)
    AND area_code IS NOT NULL AND item_code IS NOT NULL AND element_code IS NOT NULL AND year IS NOT NULL
    AND (value IS NULL OR value >= 0 OR element IN ('Stock Variation', 'Residuals'))
),
current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY domain_code, area_code, item_code, element_code, year
      ORDER BY release DESC NULLS LAST, loaded_at DESC NULLS LAST, value DESC NULLS LAST,
               element DESC NULLS LAST, unit DESC NULLS LAST, flag DESC NULLS LAST,
               area DESC NULLS LAST, item DESC NULLS LAST) AS rn
    FROM valid_facts)
  WHERE rn = 1
),
panel AS (
  SELECT domain_code, area_code, item_code, element, year, sum(value) AS value FROM (
    SELECT domain_code, area_code, item_code,
      CASE trim(element)
        WHEN 'Export Quantity' THEN 'Export' WHEN 'Import Quantity' THEN 'Import'
        WHEN 'Food supply quantity (tonnes)' THEN 'Food' WHEN 'Processing' THEN 'Processed'
        WHEN 'Losses' THEN 'Loss' WHEN 'Other uses (non-food)' THEN 'Other uses'
        ELSE trim(element) END AS element,
      year,
      CASE WHEN unit IN ('1000 Head', '1000 tonnes') THEN value * 1000 ELSE value END AS value
    FROM current_facts
    WHERE area_code NOT IN (SELECT area_code FROM group_codes)
      AND NOT (domain_code IN ('FBS', 'FBSH') AND (item_code = 2501 OR item_code >= 2900))
      AND element_code >= 5000)
  GROUP BY domain_code, area_code, item_code, element, year
),
valid_reports AS (
  SELECT * FROM trade_matrix
  WHERE reporter_code IS NOT NULL AND partner_code IS NOT NULL AND item_code IS NOT NULL
    AND element_code IS NOT NULL AND year IS NOT NULL
    AND reporter_code <> partner_code AND (value IS NULL OR value >= 0)
),
reports AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY reporter_code, partner_code, item_code, element_code, year
      ORDER BY release DESC NULLS LAST, loaded_at DESC NULLS LAST, value DESC NULLS LAST,
               element DESC NULLS LAST, unit DESC NULLS LAST, flag DESC NULLS LAST,
               item DESC NULLS LAST, reporter DESC NULLS LAST, partner DESC NULLS LAST) AS rn
    FROM valid_reports)
  WHERE rn = 1
),
real_areas AS (
  SELECT DISTINCT area_code FROM areas WHERE area_code NOT IN (SELECT area_code FROM group_codes)
),
flows AS (
  SELECT exporter_code, importer_code, item_code, year, measure,
         CASE WHEN x IS NOT NULL AND x <> 0 THEN x ELSE coalesce(m, 0) END AS value
  FROM (
    SELECT CASE WHEN element LIKE 'Export%' THEN reporter_code ELSE partner_code END AS exporter_code,
           CASE WHEN element LIKE 'Export%' THEN partner_code ELSE reporter_code END AS importer_code,
           item_code, year,
           CASE WHEN element LIKE '%Quantity' THEN 'quantity' ELSE 'value' END AS measure,
           max(CASE WHEN element LIKE 'Export%' THEN value END) AS x,
           max(CASE WHEN element NOT LIKE 'Export%' THEN value END) AS m
    FROM reports
    WHERE element IN ('Export Quantity', 'Export Value', 'Import Quantity', 'Import Value')
    GROUP BY 1, 2, 3, 4, 5)
  WHERE exporter_code IN (SELECT area_code FROM real_areas)
    AND importer_code IN (SELECT area_code FROM real_areas)
),
gross AS (
  SELECT area_code, item_code, year, element, sum(value) AS value FROM (
    SELECT importer_code AS area_code, item_code, year, 'Import' AS element, value FROM flows WHERE measure = 'quantity'
    UNION ALL
    SELECT exporter_code, item_code, year, 'Export', value FROM flows WHERE measure = 'quantity')
  GROUP BY area_code, item_code, year, element
),
scl AS (SELECT area_code, item_code, year, element, value FROM panel WHERE domain_code = 'SCL'),
qcl_production AS (
  SELECT area_code, item_code, year, value FROM panel WHERE domain_code = 'QCL' AND element = 'Production'
),
folded_areas AS (
  SELECT area_code, area, replace(strip_accents(area), '''', '') AS folded FROM areas
),
first_mapping AS (
  SELECT country_name, map_id, iso, region_id, region, priority FROM (
    SELECT trim(country_name) AS country_name, map_id, iso, region_id, region, priority,
           row_number() OVER (PARTITION BY trim(country_name) ORDER BY priority, map_id) AS rn
    FROM region_map)
  WHERE rn = 1
),
area_regions AS (
  SELECT a.area_code, m.region_id, m.region
  FROM folded_areas a LEFT JOIN first_mapping m ON trim(a.folded) = m.country_name
),
adjusted AS (
  WITH rows AS (SELECT * FROM scl WHERE year BETWEEN 2014 AND 2018),
  series AS (SELECT DISTINCT area_code, item_code FROM rows),
  grid AS (SELECT s.area_code, s.item_code, y.year FROM series s, range(2014, 2019) y(year)),
  wide AS (
    SELECT g.area_code, g.item_code, g.year,
      coalesce(max(CASE WHEN r.element = 'Opening stocks' THEN r.value END), 0) / 1000 AS opening0,
      coalesce(max(CASE WHEN r.element = 'Production' THEN r.value END), 0) / 1000 AS production,
      coalesce(max(CASE WHEN r.element = 'Export' THEN r.value END), 0) / 1000 AS export,
      coalesce(max(CASE WHEN r.element = 'Import' THEN r.value END), 0) / 1000 AS import,
      coalesce(max(CASE WHEN r.element = 'Stock Variation' THEN r.value END), 0) / 1000 AS stock_variation,
      (coalesce(max(CASE WHEN r.element = 'Food' THEN r.value END), 0)
        + coalesce(max(CASE WHEN r.element = 'Tourist consumption' THEN r.value END), 0)) / 1000 AS food0,
      coalesce(max(CASE WHEN r.element = 'Feed' THEN r.value END), 0) / 1000 AS feed,
      coalesce(max(CASE WHEN r.element = 'Seed' THEN r.value END), 0) / 1000 AS seed,
      greatest(coalesce(max(CASE WHEN r.element = 'Processed' THEN r.value END), 0) / 1000, 0) AS processed,
      coalesce(max(CASE WHEN r.element = 'Other uses' THEN r.value END), 0) / 1000 AS other_uses,
      coalesce(max(CASE WHEN r.element = 'Loss' THEN r.value END), 0) / 1000 AS loss
    FROM grid g LEFT JOIN rows r USING (area_code, item_code, year)
    GROUP BY g.area_code, g.item_code, g.year
  ),
  stocks AS (
    SELECT *,
      max(CASE WHEN year = 2018 THEN opening0 END) OVER (PARTITION BY area_code, item_code)
        - coalesce(sum(CASE WHEN year < 2018 THEN stock_variation ELSE 0 END) OVER (
            PARTITION BY area_code, item_code ORDER BY year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
        AS opening1
    FROM wide
  ),
  lifted AS (
    SELECT *, greatest(0, -least(min(opening1) OVER w, min(opening1 + stock_variation) OVER w)) AS shift
    FROM stocks WINDOW w AS (PARTITION BY area_code, item_code)
  ),
  fed AS (
    SELECT *, opening1 + shift AS opening_stocks, opening1 + stock_variation + shift AS closing_stocks,
      greatest(CASE WHEN production > 0 AND food0 = 0 AND feed = 0 AND processed = 0 AND seed = 0 AND other_uses = 0
                    THEN production + import - export + stock_variation ELSE food0 END, 0) AS food
    FROM lifted
  )
  SELECT area_code, item_code, year, opening_stocks, production, import, export, processed, food, feed, seed,
    other_uses, loss, closing_stocks,
    (opening_stocks + production + import)
      - (export + feed + food + loss + processed + seed + other_uses + closing_stocks) AS residuals,
    opening_stocks + production + import AS regional_supply,
    export + feed + food + loss + processed + seed + other_uses + closing_stocks AS regional_demand,
    stock_variation
  FROM fed
)
