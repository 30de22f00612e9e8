-- Mid-career and retirement-age residents from the newest line of each listed area and year.
-- uses: age_cells listed_area_years
SELECT zip, year, counts[1] AS total_midcareer_25_34, counts[2] AS total_midcareer_35_44,
       counts[3] + counts[4] + counts[5] AS total_retirement
FROM (
    SELECT *, [try_cast(regexp_extract(cell, '^[0-9]{1,15}$') AS BIGINT) FOR cell IN ages] AS counts
    FROM age_cells SEMI JOIN listed_area_years USING (zip, year)
)
QUALIFY row_number() OVER (PARTITION BY zip, year ORDER BY file_id DESC, line_no DESC) = 1
