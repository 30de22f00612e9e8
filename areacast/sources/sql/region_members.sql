-- Each area and year that a region lists, once.
SELECT DISTINCT region_id, zip, year
FROM region_configs, unnest(zip_codes) AS codes(zip), unnest(years) AS listed(year)
WHERE zip IS NOT NULL AND year IS NOT NULL
