SELECT r_score, f_score, row_number() OVER (cell ORDER BY monetary DESC, customer_id)::INT AS cell_rank,
       customer_id, recency, frequency, monetary, rfm_segment,
       count(*) OVER cell AS cell_customers, avg(monetary) OVER cell AS cell_mean_monetary
FROM rfm_segments
WINDOW cell AS (PARTITION BY r_score, f_score)
QUALIFY cell_rank <= 20
