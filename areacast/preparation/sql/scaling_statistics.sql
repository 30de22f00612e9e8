-- Count, mean and deviation of every number over each scenario's train years, in both panels.
-- uses: master_values lagged_values
WITH repeated AS (
    SELECT unnest(['short', 'long']) AS scenario, unnest([2020, 2018]) AS cutoff, *
    FROM (
        SELECT 'master' AS panel, * FROM master_values
        UNION ALL SELECT 'lagged', * FROM lagged_values
    )
)
SELECT panel, scenario, feature, count(seen) AS n, avg(seen) AS mean, stddev(seen) AS std
FROM (SELECT *, if(year <= cutoff, value, NULL) AS seen FROM repeated)
GROUP BY panel, scenario, feature
