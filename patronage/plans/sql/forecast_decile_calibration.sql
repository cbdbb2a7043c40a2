WITH deciles AS (
    SELECT window_id, model_name, greatest(1, ceil(10 * (p - 1) / nullif(n - 1, 0)))::INT AS decile,
           count(*) AS n_customers, avg(forecast) AS forecast_mean, min(forecast) AS forecast_min,
           max(forecast) AS forecast_max, avg(y) AS actual_mean, sum(y) AS actual_sum
    FROM (SELECT *, row_number() OVER (PARTITION BY window_id, model_name ORDER BY forecast, customer_id) AS p
          FROM ranked_forecasts)
    GROUP BY ALL
)
SELECT *, sum(actual_sum) OVER (peers ORDER BY decile DESC) AS cumulative_actual,
       100 * actual_sum / nullif(sum(actual_sum) OVER peers, 0) AS share_pct,
       100 * cumulative_actual / nullif(sum(actual_sum) OVER peers, 0) AS cumulative_pct,
       avg(abs(actual_mean - forecast_mean) / greatest(actual_mean, 1)) OVER peers AS decile_mape
FROM deciles
WINDOW peers AS (PARTITION BY window_id, model_name)
