-- Establishments wherever the newest release states them.
-- uses: newest_releases
SELECT zip, year, est FROM newest_releases WHERE est IS NOT NULL
