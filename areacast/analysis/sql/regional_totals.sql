-- Areas and establishments by region and year, beside those of the whole panel.
-- uses: master_panel region_members
SELECT region_id, year, count(*) AS areas, coalesce(sum(est), 0)::BIGINT AS est,
       coalesce(max(year_total), 0)::BIGINT AS panel_est
FROM (SELECT *, sum(est) OVER (PARTITION BY year) AS year_total FROM master_panel)
JOIN region_members USING (zip, year)
GROUP BY region_id, year
