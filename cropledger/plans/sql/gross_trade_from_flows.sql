SELECT area_code, item_code, year, element, value FROM gross
