-- A line per scenario and region, with its test error and that of the no-change forecast.
-- uses: year_pairs region_members
WITH listed AS (
    SELECT * FROM year_pairs
    JOIN region_members USING (zip, year)
    SEMI JOIN (SELECT region_id, zip, year + 1 AS year FROM region_members)
        USING (region_id, zip, year)
), lines AS (
    SELECT scenario, region_id,
           count(*) FILTER (trains) AS train_pairs, count(*) FILTER (NOT trains) AS test_pairs,
           nullif(regr_intercept(later, earlier) FILTER (trains), 'nan') AS intercept,
           nullif(regr_slope(later, earlier) FILTER (trains), 'nan') AS slope
    FROM listed
    GROUP BY scenario, region_id
    HAVING count(DISTINCT earlier) FILTER (trains) > 1
)
SELECT lines.*,
       sqrt(avg(pow(intercept + slope * earlier - later, 2)) FILTER (NOT trains)) AS test_rmse,
       sqrt(avg(pow(earlier - later, 2)) FILTER (NOT trains)) AS baseline_rmse
FROM lines JOIN listed USING (scenario, region_id)
GROUP BY ALL
