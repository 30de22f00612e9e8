-- Each area-year's rows, sectors, establishments and largest sector.
-- uses: sector_rows
SELECT zip, year, sum(lines)::BIGINT AS row_count, count(*) AS sectors, sum(total)::BIGINT AS est,
       first(naics ORDER BY total DESC, naics) AS top_naics,
       coalesce(max(total) / nullif(sum(total), 0), 0) AS top_share
FROM (
    SELECT zip, year, naics, count(*) AS lines, coalesce(sum(est), 0) AS total
    FROM sector_rows
    GROUP BY zip, year, naics
)
GROUP BY zip, year
