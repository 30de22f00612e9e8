-- The thirty predictors or area indicators most correlated with establishments.
-- uses: lagged_values
WITH repeated AS (
    SELECT unnest(['short', 'long']) AS scenario, unnest([2020, 2018]) AS cutoff, *
    FROM (
        SELECT *, max(value) FILTER (feature = 'est') OVER (PARTITION BY zip, year) AS est
        FROM lagged_values
        QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY zip, year)
    )
), train AS (
    SELECT * FROM repeated WHERE year <= cutoff
), overall AS (
    SELECT scenario, count(*) AS total, avg(est) AS mean, stddev_pop(est) AS std
    FROM train WHERE feature = 'est' GROUP BY scenario HAVING min(est) < max(est)
), candidates AS (
    SELECT scenario, feature, corr(value, est) AS correlation
    FROM train JOIN overall USING (scenario)
    WHERE feature != 'est' GROUP BY scenario, feature HAVING min(value) < max(value)
    UNION ALL
    SELECT scenario, 'zip_' || zip, (avg(est) - mean) / std * sqrt(count(*) / (total - count(*)))
    FROM train JOIN overall USING (scenario)
    WHERE feature = 'est' GROUP BY scenario, zip, total, mean, std HAVING count(*) < total
)
SELECT scenario, (row_number() OVER ranking)::INT AS feature_rank, feature, correlation
FROM candidates
WINDOW ranking AS (PARTITION BY scenario ORDER BY round(abs(correlation), 9) DESC, feature)
QUALIFY feature_rank <= 30
