-- Industries and size bands ranked by their mean share.
-- uses: master_values
SELECT *, (row_number() OVER ranking)::INT AS share_rank
FROM (
    SELECT if(starts_with(feature, 'naics'), 'industry', 'size') AS kind, feature,
           avg(value) AS mean_share
    FROM master_values
    WHERE ends_with(feature, '_pct')
    GROUP BY feature
)
WINDOW ranking AS (PARTITION BY kind ORDER BY round(mean_share, 9) DESC NULLS LAST, feature)
