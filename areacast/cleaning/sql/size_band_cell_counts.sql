-- Raw size-band cells by year, band and kind.
WITH cells AS (
    SELECT year, band, cell, try_cast(regexp_extract(cell, '^[0-9]{1,15}$') AS BIGINT) AS number
    FROM (SELECT DISTINCT * REPLACE (if(year < 2017, n1_4, n_lt_5) AS n1_4) FROM industry_detail)
    UNPIVOT INCLUDE NULLS (cell FOR band IN (
        n1_4, n5_9, n10_19, n20_49, n50_99, n100_249, n250_499, n500_999, n1000))
)
SELECT year, band, count(number) AS numeric_cells,
       count(*) FILTER (cell = 'N') AS unavailable_cells,
       count(*) FILTER (coalesce(cell, '') = '') AS missing_cells,
       count(*) - numeric_cells - unavailable_cells - missing_cells AS bad_cells,
       coalesce(sum(number), 0)::BIGINT AS establishments
FROM cells
GROUP BY year, band
