-- The lagged panel in z-scores of each scenario's train years.
-- uses: lagged_values lagged_panel scaling_statistics
WITH scores AS (
    SELECT scenario, zip, year,
           if(year <= if(scenario = 'short', 2020, 2018), 'train', 'test') AS split,
           feature, (value - mean) / nullif(std, 0) AS score
    FROM lagged_values JOIN scaling_statistics USING (feature)
    WHERE panel = 'lagged'
), wide AS (
    FROM scores PIVOT (max(score) AS z FOR feature IN (
        'year', 'emp', 'qp1', 'ap', 'est', 'naics_11_pct', 'naics_21_pct', 'naics_22_pct',
        'naics_23_pct', 'naics_31_pct', 'naics_42_pct', 'naics_44_pct', 'naics_48_pct',
        'naics_51_pct', 'naics_52_pct', 'naics_53_pct', 'naics_54_pct', 'naics_55_pct',
        'naics_56_pct', 'naics_61_pct', 'naics_62_pct', 'naics_71_pct', 'naics_72_pct',
        'naics_81_pct', 'naics_99_pct', 'n1_4_pct', 'n5_9_pct', 'n10_19_pct', 'n20_49_pct',
        'n50_99_pct', 'n100_249_pct', 'n250_499_pct', 'n500_999_pct', 'n1000_pct',
        'median_hh_income', 'total_population', 'total_midcareer_25_34',
        'total_midcareer_35_44', 'total_retirement', 'est_lag_1'))
)
SELECT wide.*, if(est_z IS NULL, NULL, est)::DOUBLE AS est_restored
FROM wide JOIN lagged_panel USING (zip, year)
