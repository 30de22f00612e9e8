-- Each area's mean shares of small and of big businesses, and their z-scores.
-- uses: master_panel
WITH areas AS (
    SELECT zip,
           avg(list_sum([0, n1_4_pct, n5_9_pct, n10_19_pct, n20_49_pct, n50_99_pct, n100_249_pct,
                         n250_499_pct])) AS small_share,
           avg(list_sum([0, n500_999_pct, n1000_pct])) AS big_share
    FROM master_panel
    GROUP BY zip
)
SELECT *,
       (small_share - avg(small_share) OVER ()) / nullif(stddev(small_share) OVER (), 0) AS small_z,
       (big_share - avg(big_share) OVER ()) / nullif(stddev(big_share) OVER (), 0) AS big_z
FROM areas
