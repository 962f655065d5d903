SELECT * FROM (
  SELECT *,
    CASE WHEN domain_code IS NULL OR domain_code NOT IN (SELECT dataset_code FROM catalog) THEN 'unknown_domain'
         WHEN area_code IS NULL OR item_code IS NULL OR element_code IS NULL OR year IS NULL THEN 'missing_key'
         WHEN value < 0 AND element NOT IN ('Stock Variation', 'Residuals') THEN 'negative_value' END AS reason
  FROM domain_facts)
WHERE reason IS NOT NULL
