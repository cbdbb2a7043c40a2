WITH sums AS (
    SELECT window_id, model_name, n, nullif(sum(y), 0) AS total, sum(y * r) / (n * total) - 0.5 AS own,
           sum(y * ideal) / (n * total) - 0.5 AS best,
           sum(y) FILTER (r <= greatest(1, n // 10)) AS top_10, sum(y) FILTER (r <= greatest(1, n // 5)) AS top_20,
           count(*) FILTER (greatest(r, ideal) <= greatest(1, n // 10)) / greatest(1, n // 10) AS precision_10,
           avg(miss) FILTER (r <= n // 20) AS top5_mape, avg(miss) FILTER (r <= n // 10) AS top10_mape
    FROM (SELECT *, abs(y - forecast) / greatest((abs(y) + abs(forecast)) / 2, 1) AS miss FROM ranked_forecasts)
    GROUP BY window_id, model_name, n
)
SELECT window_id, model_name, n, coalesce(own, 0) AS gini, if(abs(best) > 1e-12, own / best, 0) AS norm_gini,
       if(abs(best - 0.5 / n) > 1e-12, (own - 0.5 / n) / (best - 0.5 / n), 0) AS centred_gini,
       coalesce(100 * top_10 / total, 0) AS capture_10, coalesce(100 * top_20 / total, 0) AS capture_20,
       capture_10 / 10 AS lift_10, precision_10, top5_mape, top10_mape
FROM sums
