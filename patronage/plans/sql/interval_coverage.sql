WITH intervals AS (
    SELECT *, round(if(method = 'scaled', raw_low - q_hat, greatest(raw_low - q_hat, 0)), 6) AS low,
           round(raw_high + q_hat, 6) AS high
    FROM (SELECT DISTINCT * FROM backtest_forecasts) JOIN conformal_corrections USING (window_id, model_name)
    WHERE fold = 'test' AND raw_low + raw_high + later_spend IS NOT NULL
)
SELECT window_id, model_name, method, count(*) AS n_test, max(q_hat) AS q_hat,
       100 * avg((later_spend BETWEEN low AND high)::INT) AS coverage_pct,
       avg(high - low) AS mean_width, median(high - low) AS median_width
FROM intervals
GROUP BY window_id, model_name, method
