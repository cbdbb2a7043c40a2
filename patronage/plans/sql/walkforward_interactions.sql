SELECT window_id, customer_id, ln(1 + monetary) AS log_monetary, ln(1 + frequency) AS log_frequency,
       ln(1 + avg_order_value) AS log_avg_order_value, monetary / greatest(frequency, 1) AS m_per_f,
       monetary / greatest(tenure, 1) AS m_per_t, active_months / greatest(tenure / 30, 1) AS active_ratio,
       monetary / (tenure + 1) AS m_per_t_smooth, frequency / (tenure + 1) AS f_per_t_smooth,
       active_months / (tenure / 30 + 1) AS active_ratio_smooth
FROM walkforward_features
