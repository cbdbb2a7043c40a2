-- Per customer: how many share their cell, their segment in either window, and the pair of windows.
WITH shared AS (
    SELECT a.window_id AS window_a, b.window_id AS window_b, (a.rfm_segment = b.rfm_segment)::INT AS same,
           count(*) OVER (PARTITION BY a.window_id, b.window_id, a.rfm_segment, b.rfm_segment) AS n_ab,
           count(*) OVER (PARTITION BY a.window_id, b.window_id, a.rfm_segment) AS n_a,
           count(*) OVER (PARTITION BY a.window_id, b.window_id, b.rfm_segment) AS n_b,
           count(*) OVER (PARTITION BY a.window_id, b.window_id) AS n
    FROM window_segments a JOIN window_segments b ON a.customer_id = b.customer_id AND a.window_id < b.window_id
), sums AS (
    SELECT window_a, window_b, count(*) AS n_customers, avg(same) AS same_share, sum(n_ab - 1) AS together,
           sum(n_a + n_b - 2) / 2 AS most, sum(n_a - 1) * sum(n_b - 1) / nullif(sum(n - 1), 0) AS expected,
           avg(ln(n * n_ab / (n_a * n_b))) AS information, avg(ln(n / n_a) + ln(n / n_b)) / 2 AS mean_entropy
    FROM shared GROUP BY window_a, window_b
)
SELECT window_a, window_b, n_customers, same_share,
       coalesce((together - expected) / nullif(most - expected, 0), 1) AS adjusted_rand,
       coalesce(information / nullif(mean_entropy, 0), 1) AS normalized_mutual_info
FROM sums
