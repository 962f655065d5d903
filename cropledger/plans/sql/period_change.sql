, s AS (
  SELECT item_code, coalesce(sum(CASE WHEN year = 2000 THEN value END), 0) AS start_value,
    coalesce(sum(CASE WHEN year = 2018 THEN value END), 0) AS end_value
  FROM qcl_production WHERE year IN (2000, 2018) GROUP BY item_code
)
SELECT item_code, start_value, end_value, end_value - start_value AS difference,
  CASE WHEN start_value <> 0 THEN end_value / start_value END AS ratio,
  CAST(row_number() OVER (ORDER BY end_value - start_value DESC, item_code) AS INTEGER) AS rank
FROM s WHERE end_value > 0
