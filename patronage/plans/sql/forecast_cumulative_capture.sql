SELECT window_id, model_name, r AS forecast_rank, customer_id, 100 * r / n AS rank_pct,
       coalesce(100 * sum(y) OVER (peers ORDER BY r) / nullif(sum(y) OVER peers, 0), 0) AS capture_pct
FROM ranked_forecasts
WINDOW peers AS (PARTITION BY window_id, model_name)
