-- The no-change forecast's error over rows and over areas.
-- uses: no_change_predictions
SELECT scenario, split, count(*) AS areas, sum(years)::BIGINT AS pairs,
       sqrt(sum(squares) / sum(years)) AS pooled_rmse, sqrt(avg(squares / years)) AS macro_rmse
FROM (
    SELECT scenario, split, count(*) AS years, sum(pow(est_pred - est_true, 2)) AS squares
    FROM no_change_predictions
    GROUP BY scenario, split, zip
)
GROUP BY scenario, split
