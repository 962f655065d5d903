, t AS (
  SELECT item_code, 0 AS s FROM qcl_production UNION ALL SELECT item_code, 1 FROM scl
  UNION ALL SELECT item_code, 2 FROM panel WHERE domain_code = 'TCL' UNION ALL SELECT item_code, 3 FROM reports
),
f AS (SELECT item_code, bool_or(s = 0) AS in_production, bool_or(s = 1) AS in_accounts,
        bool_or(s = 2) AS in_gross_trade, bool_or(s = 3) AS in_bilateral FROM t GROUP BY item_code)
SELECT item_code, in_production, in_accounts, in_gross_trade, in_bilateral,
  CAST(in_production::INT + in_accounts::INT + in_gross_trade::INT + in_bilateral::INT AS INTEGER) AS n_sources,
  item_code IN (SELECT item_code FROM commodities) AS in_outline
FROM f
