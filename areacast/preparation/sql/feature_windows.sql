-- Three standardized feature vectors in and three out, within each scenario's train years.
-- uses: master_values scaling_statistics
WITH vectors AS (
    SELECT scenario, zip, year,
           list(if(std > 0, (value - mean) / std, 0 * value) ORDER BY feature) AS vector
    FROM master_values JOIN scaling_statistics USING (feature)
    WHERE panel = 'master' AND year <= if(scenario = 'short', 2020, 2018)
    GROUP BY scenario, zip, year
), runs AS (
    SELECT scenario, zip, year AS start_year, row_number() OVER rest = 1 AS is_first,
           list(vector) OVER rest AS run
    FROM vectors
    WINDOW rest AS (
        PARTITION BY scenario, zip ORDER BY year ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING
    )
)
SELECT * EXCLUDE (run), run[1:3] AS inputs, run[4:6] AS labels FROM runs WHERE len(run) = 6
