, prof AS (
  SELECT domain_code, count(DISTINCT area_code) AS n_areas, count(DISTINCT item_code) AS n_items,
    count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT (area_code, item_code, element_code)) AS series, count(value) AS filled
  FROM current_facts GROUP BY domain_code
)
SELECT p.domain_code, c.dataset_name, c.date_update, n_areas::BIGINT AS n_areas, n_items::BIGINT AS n_items,
  n_years::BIGINT AS n_years, first_year, last_year,
  round_even(100.0 * (series * n_years - filled) / (series * n_years), 1) AS pct_missing
FROM prof p LEFT JOIN catalog c ON p.domain_code = c.dataset_code
