-- Rows and the sum of one measure, by processed dataset and year.
-- uses: sector_rows current_totals median_incomes populations age_groups households
-- uses: yearly_unemployment
SELECT dataset, year, count(*) AS row_count, sum(measure) AS measure_sum
FROM (
    SELECT 'industry_detail' AS dataset, year, est::DOUBLE AS measure FROM sector_rows
    UNION ALL SELECT 'business_totals', year, est FROM current_totals
    UNION ALL SELECT 'household_income', year, median_hh_income FROM median_incomes
    UNION ALL SELECT 'population', year, total_population FROM populations
    UNION ALL SELECT 'age_bands', year, total_retirement FROM age_groups
    UNION ALL SELECT 'household_counts', year, total_households FROM households
    UNION ALL SELECT 'unemployment', year, unemployment_rate FROM yearly_unemployment
)
GROUP BY dataset, year
