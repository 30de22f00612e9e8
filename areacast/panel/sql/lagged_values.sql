-- The lagged panel with one row per number, the year included.
-- uses: lagged_panel
SELECT zip, row_year AS year, feature, value
FROM (
    SELECT zip, year AS row_year, COLUMNS(* EXCLUDE (zip, emp_nf, qp1_nf, ap_nf))::DOUBLE
    FROM lagged_panel
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (zip, row_year))))
