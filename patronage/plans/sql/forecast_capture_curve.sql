WITH captures AS (
    SELECT window_id, model_name, k_pct,
           coalesce(100 * sum(y) FILTER (r <= greatest(1, n * k_pct // 100)) / nullif(sum(y), 0), 0) AS got,
           coalesce(100 * sum(y) FILTER (ideal <= greatest(1, n * k_pct // 100)) / nullif(sum(y), 0), 0) AS best
    FROM (SELECT *, unnest([1, 5, 10, 15, 20, 25, 30, 40, 50, 70, 100]) AS k_pct FROM ranked_forecasts) GROUP BY ALL
)
SELECT model_name, k_pct, count(*)::INT AS n_windows, avg(got) AS capture_mean, stddev_pop(got) AS capture_std,
       avg(best) AS oracle_mean, capture_mean / k_pct AS lift,
       if(k_pct < 100 AND abs(oracle_mean - k_pct) > 1e-10, 100 * (capture_mean - k_pct) / (oracle_mean - k_pct), NULL)
           AS oracle_gain_pct
FROM captures
GROUP BY model_name, k_pct
