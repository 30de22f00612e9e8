-- The mean first-edition rate by region and year.
SELECT region_id, year(try_cast(obs_date AS DATE))::INT AS year,
       count(*) FILTER (isfinite(rate_first)) AS observations,
       avg(rate_first) FILTER (isfinite(rate_first)) AS unemployment_rate
FROM (SELECT DISTINCT * FROM unemployment_series)
WHERE regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year > 0
GROUP BY ALL
