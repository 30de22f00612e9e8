-- What the table of current totals holds once every release has arrived.
-- uses: newest_releases listed_area_years
SELECT zip, year, row_id, released_at, emp, qp1, ap, est, versions
FROM newest_releases SEMI JOIN listed_area_years USING (zip, year)
