-- Every cell of the income reports that stands under an area.
WITH headers AS (
    SELECT DISTINCT file_id, unnest(cells) AS header, generate_subscripts(cells, 1) AS place
    FROM income_report
    WHERE line_no = 1
)
SELECT file_id, line_no, place::INT AS position, year,
       regexp_extract(header, '^ZCTA5 ([0-9]+)', 1)::BIGINT AS zip,
       regexp_replace(header, '^ZCTA5 [0-9]+!!', '') AS measure,
       ltrim(cells[1], chr(160)) AS label,
       cells[place] AS raw,
       try_cast(regexp_extract(translate(raw, ',+%±', ''), '^[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE)
           AS amount
FROM (SELECT DISTINCT * FROM income_report WHERE line_no > 1) JOIN headers USING (file_id)
WHERE place > 1 AND regexp_matches(header, '^ZCTA5 [0-9]{1,15}!!')
