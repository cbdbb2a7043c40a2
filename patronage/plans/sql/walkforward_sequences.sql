SELECT window_id, customer_id, list(amount ORDER BY month_no) AS revenue_seq,
       list(invoices ORDER BY month_no) AS frequency_seq,
       avg(amount) AS seq_mean, stddev_pop(amount) AS seq_std, max(amount) AS seq_max,
       avg(amount) FILTER (month_no >= m - 3) AS seq_recent3_mean,
       max(amount) FILTER (month_no >= m - 3) AS seq_recent3_max, count(*) FILTER (amount > 0) AS seq_active_months,
       avg(amount) FILTER (month_no >= m // 2) - avg(amount) FILTER (month_no < m // 2) AS seq_trend
FROM window_months
WHERE window_id > 0
GROUP BY window_id, customer_id
