-- Every complete run of an area's rows, in three shapes.
-- uses: establishment_series
WITH onwards AS (
    SELECT zip, year AS start_year, list(year) OVER rest AS years, list(est) OVER rest AS counts
    FROM establishment_series
    WINDOW rest AS (PARTITION BY zip ORDER BY year ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
), shaped AS (
    SELECT *, unnest(['single', 'wide', 'multi']) AS shape, unnest([1, 5, 3]) AS last_input,
           unnest([2, 2, 4]) AS first_label, unnest([2, 6, 6]) AS span
    FROM onwards
)
SELECT shape, zip, start_year, years[1:last_input] AS input_years, counts[1:last_input] AS inputs,
       years[first_label:span] AS label_years, counts[first_label:span] AS labels
FROM shaped
WHERE len(years) >= span
