SELECT area_code, item_code, year,
  max(CASE WHEN element = 'Opening stocks' THEN value END) AS opening_stocks,
  max(CASE WHEN element = 'Production' THEN value END) AS production,
  max(CASE WHEN element = 'Export' THEN value END) AS export,
  max(CASE WHEN element = 'Import' THEN value END) AS import,
  max(CASE WHEN element = 'Stock Variation' THEN value END) AS stock_variation,
  max(CASE WHEN element = 'Food' THEN value END) AS food,
  max(CASE WHEN element = 'Feed' THEN value END) AS feed,
  max(CASE WHEN element = 'Seed' THEN value END) AS seed,
  max(CASE WHEN element = 'Processed' THEN value END) AS processed,
  max(CASE WHEN element = 'Other uses' THEN value END) AS other_uses,
  max(CASE WHEN element = 'Tourist consumption' THEN value END) AS tourist_consumption,
  max(CASE WHEN element = 'Loss' THEN value END) AS loss,
  max(CASE WHEN element = 'Residuals' THEN value END) AS residuals
FROM scl GROUP BY area_code, item_code, year
