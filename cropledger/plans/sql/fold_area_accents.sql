SELECT area_code, area, folded FROM folded_areas
