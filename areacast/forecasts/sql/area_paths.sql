-- Every area with counts for 2012-2014, rolled on to 2050 by each scenario's line.
-- uses: pooled_lines scenario_series
WITH RECURSIVE path AS (
    SELECT scenario, zip, 2014 AS year, arg_max(est, year)::DOUBLE AS est
    FROM scenario_series
    WHERE year BETWEEN 2012 AND 2014
    GROUP BY scenario, zip
    HAVING count(*) = 3
    UNION ALL
    SELECT scenario, zip, year + 1, intercept + slope * est
    FROM path JOIN pooled_lines USING (scenario)
    WHERE year < 2050 AND slope IS NOT NULL
)
SELECT scenario, zip, year, year - 2014 AS step, est FROM path WHERE year > 2014
