, people AS (
  SELECT area_code, year, sum(value) * 1000 AS people FROM current_facts
  WHERE domain_code = 'OA' AND element = 'Total Population - Both sexes' GROUP BY ALL HAVING sum(value) > 0
),
outline AS (
  SELECT row_no, sector,
    last_value(fbs_code IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fbs_code
  FROM commodities
),
sectors AS (SELECT fbs_code, arg_min(sector, row_no) AS sector FROM outline WHERE sector IS NOT NULL GROUP BY ALL),
energy AS (
  SELECT region_id, f.area_code, f.year, sector, people, f.value
  FROM current_facts f JOIN people p USING (area_code, year)
  LEFT JOIN area_regions r ON r.area_code = f.area_code
  LEFT JOIN sectors s ON s.fbs_code = f.item_code
  WHERE domain_code = 'FBS' AND element = 'Food supply (kcal/capita/day)' AND f.value IS NOT NULL
    AND item_code <> 2501 AND item_code < 2900 AND f.area_code NOT IN (SELECT area_code FROM group_codes)
),
populations AS (
  SELECT region_id, year, sum(people) AS population FROM (SELECT DISTINCT region_id, area_code, year, people FROM energy) GROUP BY ALL
),
parts AS (
  SELECT e.region_id, e.sector, e.year, any_value(population) AS population, sum(value * people) / any_value(population) AS kcal_per_day
  FROM energy e JOIN populations p ON p.region_id IS NOT DISTINCT FROM e.region_id AND p.year = e.year
  GROUP BY ALL
)
SELECT *, kcal_per_day / nullif(sum(kcal_per_day) OVER (PARTITION BY region_id, year), 0) AS share FROM parts
