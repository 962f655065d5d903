, t AS (SELECT area_code, item_code, year, element, value FROM panel
        WHERE domain_code = 'TCL' AND element IN ('Export', 'Import')),
w AS (SELECT item_code, year, sum(CASE WHEN element = 'Export' THEN value END) AS x,
        sum(CASE WHEN element = 'Import' THEN value END) AS i FROM t GROUP BY item_code, year),
it AS (SELECT item_code, sum(x) AS sx, sum(i) AS si FROM w GROUP BY item_code),
pr AS (SELECT item_code, sum(value) AS sp FROM qcl_production GROUP BY item_code)
SELECT t.area_code, t.item_code, t.year, t.element,
  CASE WHEN pr.sp IS NULL OR pr.sp = 0 THEN NULL
       WHEN it.sx / pr.sp < 0.01 AND it.si / pr.sp < 0.01 THEN 0.0
       WHEN t.element = 'Export' THEN CASE WHEN w.x <> 0 THEN t.value * (w.x + w.i) / (2 * w.x) END
       ELSE CASE WHEN w.i <> 0 THEN t.value * (w.x + w.i) / (2 * w.i) END END AS value
FROM t JOIN w USING (item_code, year) JOIN it USING (item_code) LEFT JOIN pr USING (item_code)
