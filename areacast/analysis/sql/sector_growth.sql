-- Sectors ranked within each region and year by their change from the calendar year before.
-- uses: sector_rows region_members
WITH sums AS (
    SELECT region_id, year, naics, coalesce(sum(est), 0)::BIGINT AS est
    FROM sector_rows JOIN region_members USING (zip, year)
    GROUP BY region_id, year, naics
), changes AS (
    SELECT own.*, own.est - earlier.est AS change_in_est
    FROM sums AS own LEFT JOIN sums AS earlier
        ON own.region_id = earlier.region_id AND own.naics = earlier.naics
        AND own.year = earlier.year + 1
)
SELECT *, if(change_in_est IS NULL, NULL, rank() OVER ranking)::INT AS growth_rank
FROM changes
WINDOW ranking AS (PARTITION BY region_id, year ORDER BY change_in_est DESC NULLS LAST)
