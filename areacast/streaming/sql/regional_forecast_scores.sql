-- The long scenario's line applied to the counts of 2018, scored by region and year.
-- uses: pooled_lines scenario_series establishment_series region_members
WITH steps AS (
    SELECT zip, intercept + slope * est AS one, intercept + slope * one AS two,
           intercept + slope * two AS three
    FROM scenario_series JOIN pooled_lines USING (scenario)
    WHERE scenario = 'long' AND year = 2018 AND slope IS NOT NULL
), forecasts AS (
    SELECT zip, unnest([2019, 2020, 2021]) AS year, unnest([one, two, three]) AS forecast FROM steps
)
SELECT region_id, year, count(*) AS areas, sum(est)::BIGINT AS est_true, sum(forecast) AS est_pred,
       sqrt(avg(pow(forecast - est, 2))) AS rmse
FROM forecasts JOIN establishment_series USING (zip, year) JOIN region_members USING (zip, year)
GROUP BY region_id, year
