-- Listed sector rows whose nine size bands are readable, each row id once.
-- uses: listed_area_years
WITH lines AS (
    SELECT DISTINCT row_id, try_cast(regexp_extract(zip, '^[0-9]{1,15}$') AS BIGINT) AS zip, year,
           left(naics, 2) AS naics, est,
           [if(year < 2017, n1_4, n_lt_5), n5_9, n10_19, n20_49, n50_99,
            n100_249, n250_499, n500_999, n1000] AS cells
    FROM industry_detail
    WHERE regexp_full_match(naics, '[0-9]{2}[^0-9]*')
), counted AS (
    SELECT *, [if(cell = 'N', 0, try_cast(regexp_extract(cell, '^[0-9]{1,15}$') AS BIGINT))
               FOR cell IN cells] AS bands
    FROM lines SEMI JOIN listed_area_years USING (zip, year)
)
SELECT row_id, zip, year, naics, est,
       bands[1] AS n1_4, bands[2] AS n5_9, bands[3] AS n10_19, bands[4] AS n20_49,
       bands[5] AS n50_99, bands[6] AS n100_249, bands[7] AS n250_499, bands[8] AS n500_999,
       bands[9] AS n1000
FROM counted
WHERE list_count(bands) = 9
