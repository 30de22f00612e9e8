-- The change of establishments from each area's nearest earlier year.
-- uses: newest_releases
SELECT zip, year, est, lag(year) OVER area AS lag_year, lag(est) OVER area AS est_lag_1,
       est - est_lag_1 AS change_in_est
FROM newest_releases
WINDOW area AS (PARTITION BY zip ORDER BY year)
QUALIFY lag_year IS NOT NULL
