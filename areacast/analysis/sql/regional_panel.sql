-- Each region's panel rows with households and unemployment.
-- uses: master_panel region_members households yearly_unemployment
SELECT region_id, zip, year, est, total_population, total_households, unemployment_rate
FROM master_panel
JOIN region_members USING (zip, year)
LEFT JOIN households USING (zip, year)
LEFT JOIN yearly_unemployment USING (region_id, year)
