-- Each count predicted by the one before it in the same split.
-- uses: scenario_series
WITH labelled AS (
    SELECT *, max(year) FILTER (year <= cutoff) OVER (PARTITION BY scenario) AS carried,
           if(year < carried, 'train', 'test') AS split
    FROM scenario_series
)
SELECT scenario, zip, year, split, lag(year) OVER area AS input_year,
       lag(est) OVER area AS est_pred, est AS est_true
FROM labelled
WHERE carried IS NOT NULL
WINDOW area AS (PARTITION BY scenario, split, zip ORDER BY year)
QUALIFY input_year IS NOT NULL
