-- Every area-year's establishments and share for every sector that occurs anywhere.
-- uses: sector_rows
WITH grid AS (
    SELECT zip, year, unnest((SELECT list(DISTINCT naics) FROM sector_rows)) AS naics
    FROM (SELECT DISTINCT zip, year FROM sector_rows)
), sums AS (
    SELECT zip, year, 'naics_' || naics || '_pct' AS feature, coalesce(sum(est), 0)::BIGINT AS est
    FROM grid LEFT JOIN sector_rows USING (zip, year, naics)
    GROUP BY zip, year, naics
)
SELECT *, coalesce(est / nullif(sum(est) OVER (PARTITION BY zip, year), 0), 0) AS share
FROM sums
