WITH tied AS (
    SELECT *, rank() OVER (peers ORDER BY forecast) - rank() OVER (peers ORDER BY forecast DESC) AS forecast_rank,
           rank() OVER (peers ORDER BY y) - rank() OVER (peers ORDER BY y DESC) AS y_rank, avg(y) OVER peers AS y_mean
    FROM ranked_forecasts WINDOW peers AS (PARTITION BY window_id, model_name)
)
SELECT window_id, model_name, count(*) AS n, avg(abs(forecast - y)) AS mae, sqrt(avg((forecast - y) ** 2)) AS rmse,
       if(min(y) = max(y), 0, 1 - sum((forecast - y) ** 2) / sum((y - y_mean) ** 2)) AS r2,
       if(min(y) = max(y) OR min(forecast) = max(forecast), 0, corr(forecast_rank, y_rank)) AS spearman
FROM tied
GROUP BY window_id, model_name
