SELECT domain_code, area_code, area, item_code, item, element_code, element, year, unit, value, flag, release, loaded_at
FROM current_facts
