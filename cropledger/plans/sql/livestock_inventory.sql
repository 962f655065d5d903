SELECT item_code, year, coalesce(sum(value), 0) AS head FROM (
  SELECT item_code, year, value FROM panel WHERE domain_code = 'QCL' AND element = 'Stocks'
  UNION ALL
  SELECT item_code, year, value * 1000 FROM panel WHERE domain_code = 'OA' AND element = 'Total Population - Both sexes')
GROUP BY item_code, year
