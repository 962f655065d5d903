SELECT area_code, item_code, element, year, value FROM panel
WHERE domain_code = 'SCL' AND year BETWEEN 2014 AND 2018 AND regexp_matches(element, '(?i)stock')
