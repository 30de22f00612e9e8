-- Each area's rows in the balanced panel through 2020 and through 2021.
-- uses: area_year_coverage current_totals
WITH areas AS (
    SELECT zip, count(*) FILTER (year <= 2020) AS old, count(*) FILTER (year <= 2021) AS new,
           max(est) FILTER (year = 2021) AS est
    FROM area_year_coverage JOIN current_totals USING (zip, year)
    WHERE status != 'missing_source'
    GROUP BY zip
), balanced AS (
    SELECT zip, if(old = max(old) OVER (), old, 0) AS rows_before,
           if(new = max(new) OVER (), new, 0) AS rows_after, est
    FROM areas
)
SELECT zip, rows_before, rows_after, if(rows_after > 0, est, NULL) AS est_2021,
       CASE WHEN rows_before = 0 THEN 'added'
            WHEN rows_after = 0 THEN 'dropped'
            WHEN rows_after > rows_before THEN 'extended'
            ELSE 'unchanged' END AS action
FROM balanced
WHERE rows_before + rows_after > 0
