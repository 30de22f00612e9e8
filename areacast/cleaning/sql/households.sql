-- Households from the newest line of each listed area and year.
-- uses: listed_area_years
WITH lines AS (
    SELECT line.*,
           line.cells[list_position(heading.cells, 'Geographic Area Name')] AS geography,
           list_position(heading.cells, 'Estimate!!HOUSEHOLDS BY TYPE!!Total households') AS place,
           line.cells[place] AS cell,
           try_cast(regexp_extract(geography, '^ZCTA5 ([0-9]{1,15})([^0-9]|$)', 1) AS BIGINT) AS zip
    FROM household_report AS line JOIN household_report AS heading USING (file_id)
    WHERE heading.line_no = 2 AND line.line_no > 2
)
SELECT zip, year, try_cast(regexp_extract(cell, '^[0-9]{1,15}$') AS BIGINT) AS total_households
FROM lines SEMI JOIN listed_area_years USING (zip, year)
QUALIFY row_number() OVER (PARTITION BY zip, year ORDER BY file_id DESC, line_no DESC) = 1
