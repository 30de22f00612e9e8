-- The lagged panel with the change of establishments instead of their number.
-- uses: lagged_panel
SELECT * EXCLUDE (est), est - est_lag_1 AS change_in_est FROM lagged_panel
