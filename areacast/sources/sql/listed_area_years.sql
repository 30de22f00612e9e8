-- Each listed area and year with the regions that list it.
-- uses: region_members
SELECT zip, year, count(*) AS regions, list(region_id ORDER BY region_id) AS region_ids
FROM region_members
GROUP BY zip, year
