-- Each area's place among the areas that have train rows.
-- uses: scenario_series
WITH places AS (
    SELECT scenario, zip, row_number() OVER (PARTITION BY scenario ORDER BY zip) - 1 AS hot_index
    FROM scenario_series
    WHERE year <= cutoff
    GROUP BY scenario, zip
)
SELECT scenario, zip, year, if(year <= cutoff, 'train', 'test') AS split,
       count(DISTINCT hot_index) OVER (PARTITION BY scenario) AS width, hot_index
FROM scenario_series LEFT JOIN places USING (scenario, zip)
