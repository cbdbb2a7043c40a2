SELECT rfm_segment, count(*) AS n_customers, avg(monetary) AS mean_monetary, round(sum(monetary), 2) AS total_monetary
FROM rfm_segments
GROUP BY rfm_segment
