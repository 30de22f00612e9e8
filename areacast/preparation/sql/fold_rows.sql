-- The train and test rows of every fold.
-- uses: scenario_series
WITH folds AS (
    SELECT scenario, year AS test_year,
           (row_number() OVER (PARTITION BY scenario ORDER BY year) - 1)::INT AS fold
    FROM scenario_series
    WHERE year <= cutoff
    GROUP BY scenario, year
)
SELECT scenario, fold, test_year, zip, year, if(year = test_year, 'test', 'train') AS split, est
FROM folds JOIN scenario_series USING (scenario)
WHERE fold > 0 AND year <= test_year
