-- Which datasets have each listed area and year, and whether it reaches the panel.
-- uses: listed_area_years current_totals size_mix median_incomes populations age_groups
WITH found AS (
    SELECT zip, year, t.zip IS NOT NULL AS has_totals, d.zip IS NOT NULL AS has_detail,
           i.zip IS NOT NULL AS has_income, p.zip IS NOT NULL AS has_population,
           a.zip IS NOT NULL AS has_age,
           has_totals AND has_detail AND has_income AND has_population AND has_age AS has_all
    FROM listed_area_years
    LEFT JOIN current_totals AS t USING (zip, year)
    LEFT JOIN size_mix AS d USING (zip, year)
    LEFT JOIN median_incomes AS i USING (zip, year)
    LEFT JOIN populations AS p USING (zip, year)
    LEFT JOIN age_groups AS a USING (zip, year)
), counted AS (
    SELECT *, (count(*) FILTER (has_all) OVER (PARTITION BY zip))::INT AS joined_years FROM found
)
SELECT * EXCLUDE (has_all),
       CASE WHEN NOT has_all THEN 'missing_source'
            WHEN joined_years < max(joined_years) OVER () THEN 'incomplete_area'
            ELSE 'kept' END AS status
FROM counted
