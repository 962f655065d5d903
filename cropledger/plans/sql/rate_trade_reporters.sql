, oriented AS (
  SELECT CASE WHEN element LIKE 'Export%' THEN reporter_code ELSE partner_code END AS exporter_code,
         CASE WHEN element LIKE 'Export%' THEN partner_code ELSE reporter_code END AS importer_code,
         item_code, year, element, value
  FROM reports WHERE element IN ('Export Value', 'Import Value') AND value > 0
),
sides AS (
  SELECT exporter_code, importer_code, item_code, year,
    max(value) FILTER (WHERE element = 'Export Value') AS x, max(value) FILTER (WHERE element = 'Import Value') AS m
  FROM oriented
  WHERE exporter_code IN (SELECT area_code FROM real_areas) AND importer_code IN (SELECT area_code FROM real_areas)
  GROUP BY ALL
),
ends AS (
  SELECT exporter_code AS area_code, 'Export' AS side, year, x AS own, m AS partner FROM sides
  UNION ALL SELECT importer_code, 'Import', year, m, x FROM sides
)
SELECT area_code, side, year,
  count(own + partner) AS n_both,
  count(own) - count(own + partner) AS n_own_only,
  count(partner) - count(own + partner) AS n_partner_only,
  sum(own) FILTER (WHERE partner IS NOT NULL) AS own_value,
  sum(partner) FILTER (WHERE own IS NOT NULL) AS partner_value,
  sum(abs(own - partner)) / sum(CASE WHEN own + partner IS NOT NULL THEN greatest(own, partner) END) AS gap
FROM ends GROUP BY ALL
