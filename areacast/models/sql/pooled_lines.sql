-- Each scenario's line from last year's establishments to this year's, with its errors.
-- uses: year_pairs
WITH lines AS (
    SELECT scenario,
           count(*) FILTER (trains) AS train_pairs, count(*) FILTER (NOT trains) AS test_pairs,
           nullif(regr_intercept(later, earlier) FILTER (trains), 'nan') AS intercept,
           nullif(regr_slope(later, earlier) FILTER (trains), 'nan') AS slope
    FROM year_pairs
    GROUP BY scenario
)
SELECT lines.*,
       sqrt(avg(pow(intercept + slope * earlier - later, 2)) FILTER (trains)) AS train_rmse,
       sqrt(avg(pow(intercept + slope * earlier - later, 2)) FILTER (NOT trains)) AS test_rmse
FROM lines JOIN year_pairs USING (scenario)
GROUP BY ALL
