-- The newest release of every area and year, listed or not, and how many releases it has.
SELECT *, count(DISTINCT row_id) OVER (PARTITION BY zip, year) AS versions
FROM (
    SELECT * REPLACE (try_cast(regexp_extract(zip, '^[0-9]{1,15}$') AS BIGINT) AS zip)
    FROM business_totals
)
WHERE zip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip, year ORDER BY released_at DESC, row_id DESC) = 1
