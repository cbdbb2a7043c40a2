SELECT * EXCLUDE (avg_order_value, country) FROM rfm_metrics
