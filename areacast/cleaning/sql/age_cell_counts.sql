-- Age cells by year, band and kind.
-- uses: age_cells
SELECT year, band,
       count(*) FILTER (regexp_full_match(cell, '[0-9]{1,15}')) AS numeric_cells,
       count(*) FILTER (coalesce(cell, '') = '') AS missing_cells,
       count(*) - numeric_cells - missing_cells AS bad_cells
FROM (
    SELECT year, unnest(ages) AS cell,
           unnest(['age_25_34', 'age_35_44', 'age_65_74', 'age_75_84', 'age_85_up']) AS band
    FROM age_cells
)
GROUP BY year, band
