SELECT * EXCLUDE (q_hat), greatest(forecast - lower_bound, 0) AS error_below,
       greatest(upper_bound - forecast, 0) AS error_above
FROM conformal_calibration
WHERE forecast_rank <= 100 AND forecast IS NOT NULL
