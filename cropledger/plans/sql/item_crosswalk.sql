SELECT row_no, item_code, item, upper(trim(cpc_code)) AS cpc_code,
  last_value(fbs_code IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fbs_code,
  last_value(fbs_label IGNORE NULLS) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fbs_label,
  sector
FROM commodities
