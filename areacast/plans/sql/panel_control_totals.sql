-- Rows and four sums, by panel and year.
-- uses: master_panel lagged_panel change_panel
SELECT panel, year, count(*) AS row_count, sum(target)::BIGINT AS target_sum,
       sum(emp)::BIGINT AS emp_sum, sum(median_hh_income)::BIGINT AS income_sum,
       sum(n1_4_pct) AS small_share_sum
FROM (
    SELECT 'master' AS panel, est AS target, * FROM master_panel
    UNION ALL BY NAME SELECT 'lagged' AS panel, est AS target, * FROM lagged_panel
    UNION ALL BY NAME SELECT 'change' AS panel, change_in_est AS target, * FROM change_panel
)
GROUP BY panel, year
