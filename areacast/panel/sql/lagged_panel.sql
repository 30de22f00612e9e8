-- Each row's features, relabelled with the year and establishments of the area's next row.
-- uses: master_panel
SELECT * REPLACE (lead(year) OVER area AS year, lead(est) OVER area AS est), est AS est_lag_1
FROM master_panel
WINDOW area AS (PARTITION BY zip ORDER BY year)
QUALIFY lead(year) OVER area IS NOT NULL
