-- Every area-year's share of establishments in each size band.
-- uses: sector_rows
SELECT zip, year, coalesce(sum(est), 0)::BIGINT AS est,
       sum(n1_4) / nullif(sum(est), 0) AS n1_4_pct,
       sum(n5_9) / nullif(sum(est), 0) AS n5_9_pct,
       sum(n10_19) / nullif(sum(est), 0) AS n10_19_pct,
       sum(n20_49) / nullif(sum(est), 0) AS n20_49_pct,
       sum(n50_99) / nullif(sum(est), 0) AS n50_99_pct,
       sum(n100_249) / nullif(sum(est), 0) AS n100_249_pct,
       sum(n250_499) / nullif(sum(est), 0) AS n250_499_pct,
       sum(n500_999) / nullif(sum(est), 0) AS n500_999_pct,
       sum(n1000) / nullif(sum(est), 0) AS n1000_pct
FROM sector_rows
GROUP BY zip, year
