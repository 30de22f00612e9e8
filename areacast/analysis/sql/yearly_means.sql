-- The average area's figures in each year.
-- uses: master_panel
SELECT year, count(*) AS areas,
       avg(emp) AS emp,
       avg(qp1) AS qp1,
       avg(ap) AS ap,
       avg(est) AS est,
       avg(median_hh_income) AS median_hh_income,
       avg(total_population) AS total_population,
       avg(total_midcareer_25_34) AS total_midcareer_25_34,
       avg(total_midcareer_35_44) AS total_midcareer_35_44,
       avg(total_retirement) AS total_retirement,
       coalesce(avg(total_midcareer_25_34), 0) + coalesce(avg(total_midcareer_35_44), 0)
           AS total_midcareer
FROM master_panel
GROUP BY year
