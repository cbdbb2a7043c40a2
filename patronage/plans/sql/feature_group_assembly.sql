SELECT * EXCLUDE (vip_threshold, is_vip, purchase_span, m_per_t_smooth, f_per_t_smooth, active_ratio_smooth,
                  revenue_seq, frequency_seq)
FROM walkforward_labels
JOIN walkforward_features USING (window_id, customer_id)
JOIN walkforward_interactions USING (window_id, customer_id)
JOIN walkforward_sequences USING (window_id, customer_id)
