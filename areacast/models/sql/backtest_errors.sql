-- Errors of the line refitted at each origin, and of the no-change forecast, by horizon.
-- uses: year_pairs establishment_series
WITH lines AS (
    SELECT origin, regr_intercept(later, earlier) AS a, regr_slope(later, earlier) AS b
    FROM (SELECT *, unnest(range(2013, 2021)) AS origin FROM year_pairs WHERE scenario = 'short')
    WHERE year <= origin
    GROUP BY origin
    HAVING count(DISTINCT earlier) > 1
), cases AS (
    SELECT start.year AS origin, truth.year - start.year AS horizon, start.est AS x, truth.est AS y
    FROM establishment_series AS start JOIN establishment_series AS truth USING (zip)
    WHERE origin BETWEEN 2013 AND 2020 AND horizon BETWEEN 1 AND 3
), errors AS (
    SELECT 'baseline' AS model, origin, horizon, x - y AS error FROM cases
    UNION ALL
    SELECT 'autoregression', origin, horizon,
           [a + b * x, a + b * (a + b * x), a + b * (a + b * (a + b * x))][horizon] - y
    FROM cases JOIN lines USING (origin)
)
SELECT model, origin, horizon, count(*) AS areas,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM errors
GROUP BY model, origin, horizon
