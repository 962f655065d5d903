SELECT item_code, element,
  sum(CASE WHEN year = 2014 THEN value END) AS y2014, sum(CASE WHEN year = 2015 THEN value END) AS y2015,
  sum(CASE WHEN year = 2016 THEN value END) AS y2016, sum(CASE WHEN year = 2017 THEN value END) AS y2017,
  sum(CASE WHEN year = 2018 THEN value END) AS y2018
FROM scl GROUP BY item_code, element
