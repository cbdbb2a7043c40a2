SELECT window_id, model_name, customer_id,
       row_number() OVER (PARTITION BY window_id, model_name ORDER BY forecast DESC NULLS LAST, customer_id)
           AS forecast_rank,
       forecast, q_hat, round(greatest(0, raw_low - q_hat), 6) AS lower_bound,
       round(raw_high + q_hat, 6) AS upper_bound, upper_bound - lower_bound AS width,
       later_spend BETWEEN lower_bound AND upper_bound AS covered
FROM (SELECT DISTINCT * FROM backtest_forecasts) JOIN conformal_corrections USING (window_id, model_name)
WHERE fold = 'test' AND raw_low + raw_high IS NOT NULL AND method = 'ceiling'
