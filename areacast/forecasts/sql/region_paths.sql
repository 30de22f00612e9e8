-- The area paths summed by region, after the true sums of their input years.
-- uses: area_paths scenario_series
WITH paths AS (
    SELECT scenario, zip, year, 'forecast' AS kind, est FROM area_paths
    UNION ALL
    SELECT scenario, zip, year, 'actual', est
    FROM scenario_series SEMI JOIN area_paths USING (scenario, zip)
    WHERE year BETWEEN 2012 AND 2014
)
SELECT scenario, region_id, year, kind, count(*) AS areas, sum(est) AS est
FROM paths
JOIN (SELECT DISTINCT region_id, unnest(zip_codes) AS zip FROM region_configs) USING (zip)
GROUP BY scenario, region_id, year, kind
