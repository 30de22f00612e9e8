-- Every area-year beside the rows one, two and three places earlier.
-- uses: newest_releases
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY year) AS place FROM newest_releases
)
SELECT (own.place - earlier.place)::INT AS k, zip, own.year, own.est, earlier.year AS lag_year,
       earlier.est AS est_lag, earlier.emp AS emp_lag, earlier.qp1 AS qp1_lag, earlier.ap AS ap_lag,
       own.year - earlier.year > k AS has_gap
FROM numbered AS own JOIN numbered AS earlier USING (zip)
WHERE k BETWEEN 1 AND 3
