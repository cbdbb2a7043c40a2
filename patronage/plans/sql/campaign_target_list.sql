SELECT window_id, r AS target_rank, customer_id, country, forecast, later_spend,
       sum(y) OVER (PARTITION BY window_id ORDER BY r) AS captured,
       coalesce(100 * captured / nullif(sum(y) OVER (PARTITION BY window_id), 0), 0) AS capture_pct,
       100 * r / n AS rank_pct, 0.2 * captured - 3 * r AS profit
FROM ranked_forecasts
WHERE model_name = 'Hurdle'
QUALIFY r <= greatest(1, round_even(n / 10, 0))
