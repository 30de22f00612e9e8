-- The five datasets joined, for the areas with the most years.
-- uses: joined_datasets
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY zip) AS years FROM joined_datasets)
SELECT * EXCLUDE (years) FROM counted WHERE years = (SELECT max(years) FROM counted)
