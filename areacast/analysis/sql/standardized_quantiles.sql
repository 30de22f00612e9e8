-- Quartiles and extremes of each feature's standardized area means.
-- uses: master_values
WITH means AS (
    SELECT feature, avg(value) AS mean
    FROM master_values
    WHERE feature != 'year'
    GROUP BY feature, zip
), scores AS (
    SELECT *, (mean - avg(mean) OVER alike) / nullif(stddev(mean) OVER alike, 0) AS z
    FROM means
    WINDOW alike AS (PARTITION BY feature)
)
SELECT feature, count(mean) AS areas, min(z) AS z_min, quantile_cont(z, 0.25) AS z_q1,
       quantile_cont(z, 0.5) AS z_median, quantile_cont(z, 0.75) AS z_q3, max(z) AS z_max
FROM scores
GROUP BY feature
