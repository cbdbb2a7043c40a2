SELECT customer_id, recency AS recency_days, frequency, monetary,
       ['Q1_Low', 'Q2_MidLow', 'Q3_MidHigh', 'Q4_High'][ntile(4) OVER (ORDER BY monetary, customer_id)]
           AS monetary_tier,
       CASE WHEN recency <= 180 THEN 'At-Risk' WHEN recency <= 365 THEN 'Lapsed' ELSE 'Lost' END AS churn_segment
FROM rfm_metrics
QUALIFY recency > 90
