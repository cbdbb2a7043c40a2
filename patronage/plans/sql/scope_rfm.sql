WITH customers AS (
    SELECT scope, customer_id, snapshot_date, snapshot_date - max(sale_date) FILTER (observed) AS recency_days,
           count(DISTINCT basket_id) FILTER (observed) AS frequency,
           round(sum(amount) FILTER (observed), 2)::DOUBLE AS monetary, ln(1 + greatest(monetary, 0)) AS log_monetary,
           ln(1 + frequency) AS log_frequency, round(sum(if(observed, 0, amount)), 2)::DOUBLE AS actual_clv
    FROM scoped_lines GROUP BY scope, customer_id, snapshot_date HAVING bool_or(observed)
)
SELECT *, (actual_clv >= round(quantile_cont(actual_clv, 0.9) OVER (PARTITION BY scope), 6))::INT AS is_vip
FROM customers
