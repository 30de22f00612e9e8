-- The five age cells of every area line, youngest band first.
WITH lines AS (
    SELECT DISTINCT line.*, heading.cells AS labels,
           line.cells[list_position(heading.cells, 'Geographic Area Name')] AS geography,
           'Estimate!!SEX AND AGE!!' || if(line.year >= 2017, 'Total population!!', '') AS prefix
    FROM age_report AS line JOIN age_report AS heading USING (file_id)
    WHERE heading.line_no = 2 AND line.line_no > 2
)
SELECT file_id, line_no, year,
       try_cast(regexp_extract(geography, '^ZCTA5 ([0-9]{1,15})([^0-9]|$)', 1) AS BIGINT) AS zip,
       [cells[list_position(labels, prefix || band)]
        FOR band IN ['25 to 34 years', '35 to 44 years', '65 to 74 years', '75 to 84 years',
                     '85 years and over']] AS ages
FROM lines
WHERE zip IS NOT NULL
