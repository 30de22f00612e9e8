-- Gains, losses and the net change of establishments by region and year.
-- uses: establishment_series region_members
WITH listed AS (
    SELECT * FROM establishment_series JOIN region_members USING (zip, year)
), changes AS (
    SELECT region_id, own.year, own.est - earlier.est AS change
    FROM listed AS own JOIN listed AS earlier USING (region_id, zip)
    WHERE own.year = earlier.year + 1
)
SELECT region_id, year, count(*) AS areas,
       count(*) FILTER (change > 0) AS growing_areas,
       count(*) FILTER (change < 0) AS shrinking_areas,
       sum(if(change > 0, change, 0))::BIGINT AS gained,
       sum(if(change < 0, -change, 0))::BIGINT AS lost,
       gained - lost AS net_births
FROM changes
GROUP BY region_id, year
