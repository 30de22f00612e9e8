-- The area-years that all five datasets have, with the panel's columns.
-- uses: current_totals industry_mix size_mix median_incomes populations age_groups
WITH sector_shares AS (
    SELECT zip, year,
           sum(if(feature = 'naics_11_pct', share, 0)) AS naics_11_pct,
           sum(if(feature = 'naics_21_pct', share, 0)) AS naics_21_pct,
           sum(if(feature = 'naics_22_pct', share, 0)) AS naics_22_pct,
           sum(if(feature = 'naics_23_pct', share, 0)) AS naics_23_pct,
           sum(if(feature = 'naics_31_pct', share, 0)) AS naics_31_pct,
           sum(if(feature = 'naics_42_pct', share, 0)) AS naics_42_pct,
           sum(if(feature = 'naics_44_pct', share, 0)) AS naics_44_pct,
           sum(if(feature = 'naics_48_pct', share, 0)) AS naics_48_pct,
           sum(if(feature = 'naics_51_pct', share, 0)) AS naics_51_pct,
           sum(if(feature = 'naics_52_pct', share, 0)) AS naics_52_pct,
           sum(if(feature = 'naics_53_pct', share, 0)) AS naics_53_pct,
           sum(if(feature = 'naics_54_pct', share, 0)) AS naics_54_pct,
           sum(if(feature = 'naics_55_pct', share, 0)) AS naics_55_pct,
           sum(if(feature = 'naics_56_pct', share, 0)) AS naics_56_pct,
           sum(if(feature = 'naics_61_pct', share, 0)) AS naics_61_pct,
           sum(if(feature = 'naics_62_pct', share, 0)) AS naics_62_pct,
           sum(if(feature = 'naics_71_pct', share, 0)) AS naics_71_pct,
           sum(if(feature = 'naics_72_pct', share, 0)) AS naics_72_pct,
           sum(if(feature = 'naics_81_pct', share, 0)) AS naics_81_pct,
           sum(if(feature = 'naics_99_pct', share, 0)) AS naics_99_pct
    FROM industry_mix
    GROUP BY zip, year
)
SELECT *
FROM current_totals
JOIN sector_shares USING (zip, year)
JOIN (SELECT * EXCLUDE (est) FROM size_mix) USING (zip, year)
JOIN median_incomes USING (zip, year)
JOIN populations USING (zip, year)
JOIN age_groups USING (zip, year)
