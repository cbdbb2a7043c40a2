-- A value reaches the interpolated percentile exactly if its last position in ascending order does.
WITH cut AS (
    SELECT *, quantile_cont(forecast, 0.9) OVER peers AS forecast_threshold,
           quantile_cont(y, 0.9) OVER peers AS actual_threshold,
           count(*) OVER (peers ORDER BY forecast) - 1 >= 0.9 * (n - 1) AS picked,
           count(*) OVER (peers ORDER BY y) - 1 >= 0.9 * (n - 1) AS vip
    FROM ranked_forecasts WINDOW peers AS (PARTITION BY window_id, model_name)
)
SELECT window_id, model_name, forecast_threshold, actual_threshold, count(*) FILTER (picked) AS n_selected,
       count(*) FILTER (vip) AS n_vip, avg(vip::INT) FILTER (picked) AS vip_precision,
       coalesce(100 * sum(y) FILTER (picked) / nullif(sum(y), 0), 0) AS capture_pct, capture_pct / 10 AS lift
FROM cut
GROUP BY window_id, model_name, forecast_threshold, actual_threshold
