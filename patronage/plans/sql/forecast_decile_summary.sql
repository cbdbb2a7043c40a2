SELECT window_id, model_name, avg(decile_mape) AS decile_mape, last(share_pct ORDER BY decile) AS top_share_pct,
       first(share_pct ORDER BY decile) AS bottom_share_pct,
       top_share_pct / greatest(bottom_share_pct, 0.01) AS top_to_bottom
FROM forecast_decile_calibration
GROUP BY window_id, model_name
