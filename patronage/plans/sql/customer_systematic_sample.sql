WITH numbered AS (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS p, count(*) OVER () AS n FROM rfm_segments)
SELECT sample_no::INT AS sample_no, customer_id, recency, frequency, monetary, rfm_segment
FROM range(1500) samples(sample_no) JOIN numbered ON p = if(n <= 1500, sample_no, sample_no * n // 1500)
