-- The newest readable median household income of each listed area and year.
-- uses: listed_area_years
WITH figures AS (
    SELECT * FROM income_report
    WHERE line_no > 1 AND cells[1] = 'Median income (dollars)'
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
), headers AS (
    SELECT file_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS place
    FROM income_report
    WHERE line_no = 1
), candidates AS (
    SELECT file_id, place, year,
           try_cast(regexp_extract(header, '^ZCTA5 ([0-9]{1,15})([^0-9]|$)', 1) AS BIGINT) AS zip,
           try_cast(regexp_extract(translate(cells[place], '+,', ''), '^[0-9]{1,15}$')
                    AS BIGINT) AS figure
    FROM figures JOIN headers USING (file_id)
    WHERE place > 1 AND contains(header, 'Households') AND contains(header, 'Estimate')
)
SELECT zip, year, figure AS median_hh_income
FROM candidates SEMI JOIN listed_area_years USING (zip, year)
WHERE figure IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip, year ORDER BY file_id DESC, place) = 1
