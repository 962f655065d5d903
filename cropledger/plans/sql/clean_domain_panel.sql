SELECT domain_code, area_code, item_code, element, year, value FROM panel
