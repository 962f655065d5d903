SELECT reporter_code, reporter, partner_code, partner, item_code, item, element_code, element, year, unit, value,
       flag, release, loaded_at
FROM reports
