-- Each area's mean of four measures, with the measure's range over all areas.
-- uses: newest_releases
SELECT measure, zip, avg(value) AS mean_value,
       min(avg(value)) OVER (PARTITION BY measure) AS range_min,
       max(avg(value)) OVER (PARTITION BY measure) AS range_max
FROM newest_releases UNPIVOT INCLUDE NULLS (value FOR measure IN (est, emp, qp1, ap))
GROUP BY measure, zip
