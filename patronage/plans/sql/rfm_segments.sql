SELECT customer_id, recency, frequency, monetary, avg_order_value, country,
       6 - ntile(5) OVER (ORDER BY recency, customer_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_id)::INT AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'Champion' WHEN rfm_score >= 10 THEN 'Loyal' WHEN rfm_score >= 7 THEN 'At-Risk'
            WHEN rfm_score >= 5 THEN 'Lost' ELSE 'New' END AS rfm_segment
FROM rfm_metrics
