SELECT item_code, coalesce(sum(CASE WHEN element = 'Area harvested' THEN value END), 0) AS harvested,
  coalesce(sum(CASE WHEN element = 'Area harvested' THEN value END), 0) > 0 AS "primary"
FROM panel WHERE domain_code = 'QCL' GROUP BY item_code
