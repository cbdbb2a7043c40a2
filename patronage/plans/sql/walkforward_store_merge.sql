SELECT window_id, count(*) AS n_customers, [12, 15, 18, 9, 21][window_id] AS n_months,
       round(sum(monetary), 2) AS observed_revenue, count(*) FILTER (actual_clv > 0) AS n_buyers,
       1 - n_buyers / n_customers AS zero_rate, avg(actual_clv) AS mean_clv, median(actual_clv) AS median_clv,
       stddev_samp(actual_clv) AS std_clv, max(actual_clv) AS max_clv, max(vip_threshold) AS vip_threshold,
       sum(is_vip)::BIGINT AS n_vip
FROM walkforward_features JOIN walkforward_labels USING (window_id, customer_id)
GROUP BY window_id
