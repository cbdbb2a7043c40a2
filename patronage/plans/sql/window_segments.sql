SELECT window_id, customer_id, actual_clv, is_vip,
       6 - ntile(5) OVER (peers ORDER BY recency, customer_id) + ntile(5) OVER (peers ORDER BY frequency, customer_id)
         + ntile(5) OVER (peers ORDER BY monetary, customer_id) AS score,
       CASE WHEN score >= 13 THEN 'Champion' WHEN score >= 10 THEN 'Loyal' WHEN score >= 7 THEN 'At-Risk'
            WHEN score >= 5 THEN 'Lost' ELSE 'New' END AS rfm_segment
FROM walkforward_features JOIN walkforward_labels USING (window_id, customer_id)
WINDOW peers AS (PARTITION BY window_id)
