-- Each region's listed rows, for its areas with the most years, and the number of those areas.
-- uses: joined_datasets region_members
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY region_id, zip) AS years
    FROM joined_datasets JOIN region_members USING (zip, year)
), balanced AS (
    FROM counted QUALIFY years = max(years) OVER (PARTITION BY region_id)
)
SELECT region_id, count(DISTINCT zip) OVER (PARTITION BY region_id) AS areas,
       * EXCLUDE (region_id, years)
FROM balanced
