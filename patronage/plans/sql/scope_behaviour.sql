WITH gaps AS (
    SELECT scope, customer_id,
           sale_date - lag(sale_date) OVER (PARTITION BY scope, customer_id ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT scope, customer_id, sale_date FROM scoped_lines WHERE observed)
), rhythm AS (
    SELECT scope, customer_id, avg(gap) AS mean_gap,
           if(count(gap) >= 2, 1 / (1 + stddev_pop(gap) / avg(gap)), NULL) AS steadiness
    FROM gaps GROUP BY scope, customer_id
)
SELECT scope, customer_id,
       date_diff('microsecond', min(purchase_time), max(purchase_time)) // 86400000000 AS tenure_days,
       count(DISTINCT sale_date) AS active_days, round(sum(amount), 2) / count(DISTINCT basket_id) AS avg_order_value,
       sum(units) / count(DISTINCT basket_id) AS avg_basket_size, max(mean_gap) AS avg_days_between_orders,
       count(DISTINCT l.product_id) AS product_diversity,
       if(scope = 'grocery', count(DISTINCT commodity_desc), product_diversity) AS category_diversity,
       max(steadiness) AS regularity, round(sum(amount), 2) / active_days AS spend_per_active_day
FROM scoped_lines l JOIN rhythm USING (scope, customer_id)
LEFT JOIN grocery_products p ON l.product_id = p.product_id::VARCHAR
WHERE observed
GROUP BY scope, customer_id
