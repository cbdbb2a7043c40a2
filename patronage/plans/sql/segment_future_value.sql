SELECT window_id, rfm_segment, count(*) AS n_customers, min(actual_clv) AS clv_min,
       quantile_cont(actual_clv, 0.25) AS clv_q1, median(actual_clv) AS clv_median,
       quantile_cont(actual_clv, 0.75) AS clv_q3, max(actual_clv) AS clv_max, avg(actual_clv) AS clv_mean,
       avg((actual_clv = 0)::INT) AS zero_rate, avg(is_vip) AS vip_rate
FROM window_segments
GROUP BY window_id, rfm_segment
