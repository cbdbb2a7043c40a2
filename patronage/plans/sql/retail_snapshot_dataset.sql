WITH histories AS (
    SELECT window_id, customer_id, list(amount ORDER BY month_no) AS monthly_revenue,
           list(invoices ORDER BY month_no) AS monthly_frequency,
           list(if(invoices = 0, 0, amount / invoices) ORDER BY month_no) AS monthly_aov
    FROM window_months GROUP BY window_id, customer_id
)
SELECT * EXCLUDE (window_id, purchase_span, vip_threshold)
FROM window_features JOIN histories USING (window_id, customer_id) JOIN window_labels USING (window_id, customer_id)
WHERE window_id = 0
