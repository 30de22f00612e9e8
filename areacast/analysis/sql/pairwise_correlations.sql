-- The correlation of every two numeric columns, over the rows where both have a value.
-- uses: master_values
SELECT feature_a, feature_b, count(x) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM master_values AS a JOIN master_values AS b USING (zip, year)
)
GROUP BY feature_a, feature_b
