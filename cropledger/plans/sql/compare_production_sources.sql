, r AS (SELECT * FROM panel WHERE domain_code IN ('QCL', 'SCL') AND element = 'Production' AND year BETWEEN 2010 AND 2020)
SELECT area_code, item_code, year, max(CASE WHEN domain_code = 'QCL' THEN value END) AS qcl,
  max(CASE WHEN domain_code = 'SCL' THEN value END) AS scl,
  max(CASE WHEN domain_code = 'SCL' THEN value END) - max(CASE WHEN domain_code = 'QCL' THEN value END) AS diff
FROM r GROUP BY area_code, item_code, year
