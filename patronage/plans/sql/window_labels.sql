WITH future AS (
    SELECT window_id, customer_id, round(sum(if(observed, 0, revenue)), 2)::DOUBLE AS actual_clv
    FROM window_lines GROUP BY window_id, customer_id HAVING bool_or(observed)
)
SELECT *, round(quantile_cont(actual_clv, 0.9) OVER (PARTITION BY window_id), 6) AS vip_threshold,
       (actual_clv >= vip_threshold)::INT AS is_vip
FROM future
