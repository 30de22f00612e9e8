-- Published establishments beside the sums of the sector rows and of their bands.
-- uses: current_totals sector_rows
WITH sums AS (
    SELECT zip, year, coalesce(sum(est), 0)::BIGINT AS sector_est,
           sum(n1_4 + n5_9 + n10_19 + n20_49 + n50_99 + n100_249
               + n250_499 + n500_999 + n1000)::BIGINT AS banded_est
    FROM sector_rows
    GROUP BY zip, year
)
SELECT zip, year, est AS totals_est, sector_est, banded_est, est - sector_est AS difference,
       CASE WHEN sector_est IS NULL THEN 'no_detail'
            WHEN est IS NULL THEN 'no_totals'
            WHEN est = sector_est THEN 'equal'
            ELSE 'different' END AS status
FROM current_totals FULL JOIN sums USING (zip, year)
