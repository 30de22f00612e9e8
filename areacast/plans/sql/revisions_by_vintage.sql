-- What the releases through 2018, through 2020 and since then each added or corrected.
-- uses: listed_area_years
WITH releases AS (
    SELECT * REPLACE (try_cast(regexp_extract(zip, '^[0-9]{1,15}$') AS BIGINT) AS zip),
           1 + (epoch(released_at) >= epoch(DATE '2019-01-01'))::INT
             + (epoch(released_at) >= epoch(DATE '2021-01-01'))::INT AS vintage
    FROM business_totals
), known AS (
    SELECT vintage, zip, year, {'emp': emp, 'qp1': qp1, 'ap': ap, 'est': est} AS figures
    FROM releases SEMI JOIN listed_area_years USING (zip, year)
    QUALIFY row_number() OVER (
        PARTITION BY vintage, zip, year ORDER BY released_at DESC, row_id DESC) = 1
), paired AS (
    SELECT *, lag(figures) OVER (PARTITION BY zip, year ORDER BY vintage) AS previous FROM known
)
SELECT vintage, zip, year, if(previous IS NULL, 'added', 'corrected') AS change, unnest(figures),
       previous.emp AS previous_emp, previous.qp1 AS previous_qp1,
       previous.ap AS previous_ap, previous.est AS previous_est
FROM paired
WHERE figures IS DISTINCT FROM previous
