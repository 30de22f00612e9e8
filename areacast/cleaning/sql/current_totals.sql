-- The newest totals of each listed area and year.
-- uses: newest_releases listed_area_years
SELECT zip, year, emp_nf, emp, qp1_nf, qp1, ap_nf, ap, est
FROM newest_releases SEMI JOIN listed_area_years USING (zip, year)
